"""Read source tables and store result tables using their declared schemas."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfworth import schemas
from shelfworth.functions.text import typed_csv
from shelfworth.schemas import SourceTableSchema, TableSchema
from shelfworth.session import run_concurrently
from shelfworth.sources.exports import export_table
from shelfworth.sources.files import read_csv, write_csv, write_parquet
from shelfworth.sources.folders import HadoopPath
from shelfworth.sources.lines import read_lines


@dataclass(frozen=True)
class Crawl:
    """A directory that stores each table of a crawl as ``<table name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: TableSchema) -> str:
        return posixpath.join(self.folder, f"{table.name}.parquet")

    def read(self, table: TableSchema) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    @property
    def games(self) -> DataFrame:
        return self.read(schemas.GAMES)

    @property
    def profiles(self) -> DataFrame:
        return self.read(schemas.PROFILES)

    @property
    def memberships(self) -> DataFrame:
        return self.read(schemas.MEMBERSHIPS)

    @property
    def friends(self) -> DataFrame:
        return self.read(schemas.FRIENDS)

    @property
    def apps(self) -> DataFrame:
        return self.read(schemas.APPS)

    @property
    def genres(self) -> DataFrame:
        return self.read(schemas.GENRES)

    @property
    def dump_lines(self) -> DataFrame:
        return self.read(schemas.DUMP_LINES)

    @property
    def csv_lines(self) -> DataFrame:
        return self.read(schemas.CSV_LINES)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the path matches ``*.parquet`` or is a directory containing such files."""
    return path.rstrip("/").endswith(".parquet") or HadoopPath(spark, path).holds(
        "*.parquet"
    )


def read_source(
    spark: SparkSession, path: str, table: SourceTableSchema, sql_quoted: bool = False
) -> DataFrame:
    """Read a source table from Parquet, CSV with a header or, if ``sql_quoted``, a legacy export.

    Parquet and CSV columns are matched by name and cast to their declared types. Missing columns
    are omitted, so a job that needs one fails instead of computing on nulls.
    """
    if is_parquet(spark, path):
        raw_df, cast_column = spark.read.parquet(
            path
        ), lambda column, dtype: column.cast(dtype)
    elif sql_quoted:
        return export_table(read_lines(spark, path, table), table)
    else:
        raw_df, cast_column = (
            read_csv(spark, path, inferSchema=False, enforceSchema=False),
            typed_csv,
        )

    available_columns = {name.lower(): name for name in raw_df.columns}
    typed_columns = []
    for (name, dtype), header_name in zip(
        table.types.items(), table.header.lower().split(",")
    ):
        if source_column := available_columns.get(
            name.lower()
        ) or available_columns.get(header_name):
            typed_columns.append(cast_column(raw_df[source_column], dtype).alias(name))
    return raw_df.select(*typed_columns)


def read_result(spark: SparkSession, path: str, table: TableSchema) -> DataFrame:
    """Read a stored result table. CSV reads fail on a header mismatch or a malformed row.

    PlayerGamesAndGenres uses its stored schema, since its genre columns can vary.
    """
    if table == schemas.GAMES_AND_GENRES:
        return spark.read.parquet(path)
    if table.has_lists:
        return spark.read.schema(table.ddl).parquet(path)
    return read_csv(
        spark, path, table.ddl, multi_line=False, enforceSchema=False, mode="FAILFAST"
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any Parquet or CSV table.

    CSV columns are read as strings unless the header matches a result table.
    """
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    header = read_csv(spark, path, multi_line=False, inferSchema=False).columns
    for table in schemas.RESULT_TABLES:
        if table.columns == header:
            return read_result(spark, path, table)
    return read_csv(spark, path, inferSchema=False)


@dataclass(frozen=True)
class ResultStore:
    """An output directory with one subdirectory per result table.

    Tables with array columns are stored as Parquet, and the rest as CSV with a header.
    ``cap_files`` limits each table to its ``max_files``. Disable it for large crawls so that
    every task writes its own file.
    """

    spark: SparkSession
    folder: str
    cap_files: bool = True

    def path(self, table: TableSchema) -> str:
        return posixpath.join(self.folder, table.name)

    def read(self, table: TableSchema) -> DataFrame:
        return read_result(self.spark, self.path(table), table)

    def write(self, table: TableSchema, df: DataFrame) -> None:
        write = write_parquet if table.has_lists else write_csv
        write(df, self.path(table), table.max_files if self.cap_files else None)

    def write_all(self, tables: Mapping[TableSchema, DataFrame]) -> None:
        run_concurrently(
            self.spark, [partial(self.write, *entry) for entry in tables.items()]
        )
