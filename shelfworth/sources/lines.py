"""Read text files as lines and parse records into typed rows, for both dumps and exports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworth.functions.records import decode_fields, fits
from shelfworth.functions.text import try_cast_strict
from shelfworth.schemas import SOURCE_TABLES, SourceTableSchema
from shelfworth.sources.folders import HadoopPath


def read_lines(
    spark: SparkSession, path: str, table: SourceTableSchema | None = None
) -> DataFrame:
    """Read one table's text files as ``line_id, source_table, file_name, line_text``.

    Lines are split only on line feeds, since a string value may contain a bare carriage return.
    ``line_id`` is unique within a table but is not a line number.
    """
    strip_cr_expr = (
        "if(endswith(value, chr(13)), left(value, length(value) - 1), value)"
    )
    return spark.read.text(path, lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(table.dump_name if table else "").alias("source_table"),
        F.col("_metadata.file_path").alias("file_name"),
        F.expr(strip_cr_expr).alias("line_text"),
    )


def read_line_folders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and union the lines from each source table's subdirectory, such as ``Games``."""
    root = HadoopPath(spark, input_dir)
    available_tables = [
        table for table in SOURCE_TABLES if (root / table.dump_name).exists()
    ]
    if not available_tables:
        raise FileNotFoundError(
            f"{input_dir} has no subfolder named after a source table"
        )
    dfs = [
        read_lines(spark, str(root / table.dump_name), table)
        for table in available_tables
    ]
    return reduce(DataFrame.unionByName, dfs)


def filter_by_table(df: DataFrame, table: SourceTableSchema) -> DataFrame:
    """Return the lines or records that belong to the given source table."""
    return df.filter(F.col("source_table") == table.dump_name)


def matches_source_schema(
    record: Column, tables: Iterable[SourceTableSchema] = SOURCE_TABLES
) -> Column:
    """Check that the record is well formed and has the field count of its ``source_table``."""
    names_by_field_count: dict[int, list[str]] = {}
    for table in tables:
        names_by_field_count.setdefault(len(table.columns), []).append(table.dump_name)
    source = F.col("source_table")
    conditions = [
        source.isin(names) & fits(record, field_count)
        for field_count, names in names_by_field_count.items()
    ]
    return reduce(lambda acc, condition: acc | condition, conditions)


def cast_record_fields(
    records: DataFrame, table: SourceTableSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each valid ``record`` into the table's typed columns. Failed casts become null."""
    typed_columns = [
        try_cast_strict(F.expr(f"fields[{position}]"), dtype).alias(name)
        for position, (name, dtype) in enumerate(table.types.items())
    ]
    # The explode blocks predicate pushdown, which would repeat the decoding in every later filter.
    fields = F.explode(F.array(decode_fields(F.col("record"))))
    return records.select(*keep, fields.alias("fields")).select(*keep, *typed_columns)
