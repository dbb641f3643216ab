"""Jobs that convert SQL dumps and legacy exports to tables and quarantine invalid records."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworth.functions.records import decode_fields, may_contain_line_break
from shelfworth.jobs import Report
from shelfworth.schemas import SOURCE_TABLES, SourceTableSchema
from shelfworth.session import run_concurrently
from shelfworth.sources import dumps, exports
from shelfworth.sources.files import (
    write_line_break_marker,
    read_csv,
    write_csv,
    write_parquet,
)
from shelfworth.sources.lines import filter_by_table, read_line_folders, read_lines
from shelfworth.sources.scratch import materialize
from shelfworth.sources.tables import Crawl

REJECTS = "rejects"


def to_csv_rows(checked: DataFrame, table: SourceTableSchema) -> DataFrame:
    """Decode one table's valid records into string columns.

    Decoding runs before the repartition, so the few writer tasks only have to sort.
    """
    columns = table.header.split(",")
    valid_records = filter_by_table(checked, table).filter("fits")
    fields = valid_records.select(decode_fields(F.col("record")).alias("fields"))
    rows = fields.selectExpr(
        *(f"fields[{i}] AS field_{i}" for i in range(len(columns)))
    )
    if table.max_files:
        rows = rows.repartition(table.max_files, "field_0").sortWithinPartitions(
            "field_0"
        )
    return rows.toDF(*columns)


def _write_csv_tables(
    checked: DataFrame, paths: Mapping[SourceTableSchema, str]
) -> None:
    """Write the tables as CSV concurrently and mark which of them are splittable."""
    spark = checked.sparkSession
    multiline_tables = set()

    def find_multiline_tables() -> None:
        matches = checked.filter(
            F.col("fits") & may_contain_line_break(F.col("record"))
        )
        multiline_tables.update(
            name for (name,) in matches.select("source_table").distinct().collect()
        )

    def write_table(table: SourceTableSchema) -> None:
        write_csv(to_csv_rows(checked, table), paths[table])

    run_concurrently(
        spark,
        [*(partial(write_table, table) for table in paths), find_multiline_tables],
    )
    for table, path in paths.items():
        write_line_break_marker(spark, path, table.dump_name in multiline_tables)


def _build_conversion_report(checked: DataFrame) -> Report:
    counts = checked.groupBy("source_table").agg(
        F.expr("count_if(fits) AS loaded_rows"),
        F.expr("count_if(NOT fits AND tuple_no IS NOT NULL) AS rejected_tuples"),
        F.expr("count_if(tuple_no IS NULL) AS broken_statements"),
    )
    return {"Conversion": counts}


def lines_to_csv(lines: DataFrame, output: str, cap_files: bool = True) -> Report:
    """Overwrite one CSV folder per source table and the ``rejects`` Parquet folder.

    Lines are parsed once. Values are decoded but not cast, so the conversion is lossless. With
    ``cap_files``, each table is hash-partitioned by its first field into at most ``max_files``
    files, each sorted lexicographically by that field. Otherwise, every task writes its own input
    partition without a shuffle.
    """
    checked = materialize(dumps.validate_records(lines))
    tables = [
        table if cap_files else replace(table, max_files=None)
        for table in SOURCE_TABLES
    ]
    paths = {table: posixpath.join(output, table.dump_name) for table in tables}
    rejected = dumps.get_rejected_records(checked)
    write_rejects = partial(write_parquet, rejected, posixpath.join(output, REJECTS))
    run_concurrently(
        lines.sparkSession, [partial(_write_csv_tables, checked, paths), write_rejects]
    )
    return _build_conversion_report(checked)


def read_converted(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read the CSV output of ``lines_to_csv`` as ``source_table, record_key, fields``."""
    table_dfs = []
    for table in SOURCE_TABLES:
        columns = table.header.split(",")
        string_schema = ", ".join(f"{name} string" for name in columns)
        rows = read_csv(spark, posixpath.join(csv_dir, table.dump_name), string_schema)
        table_dfs.append(
            rows.selectExpr(
                f"'{table.dump_name}' AS source_table",
                f"{columns[0]} AS record_key",
                f"array({table.header}) AS fields",
            )
        )
    return reduce(DataFrame.unionByName, table_dfs)


def convert_dumps(
    spark: SparkSession, dump_folder: str, output: str, *, many_files: bool = False
) -> Report:
    """Convert a folder with one subfolder of SQL dumps per table into CSV files with headers."""
    return lines_to_csv(
        read_line_folders(spark, dump_folder), output, cap_files=not many_files
    )


def convert_dump(
    spark: SparkSession, dump: str, output: str, header: str, files: int
) -> Report:
    """Convert any single table's SQL dump to CSV with the given header and maximum file count.

    Records that do not match the header go to the _rejects Parquet subfolder, which CSV readers
    skip.
    """
    if files < 1:
        raise ValueError(f"the file count must be at least 1, not {files}")
    ddl = ", ".join(f"field_{i} string" for i in range(len(header.split(","))))
    table = SourceTableSchema(
        "dump", ddl, max_files=files, dump_name="dump", header=header
    )
    checked = materialize(
        dumps.validate_records(read_lines(spark, dump, table), [table])
    )
    _write_csv_tables(checked, {table: output})
    write_parquet(
        dumps.get_rejected_records(checked), posixpath.join(output, f"_{REJECTS}")
    )
    return _build_conversion_report(checked)


def _write_crawl(
    crawl: Crawl, load_table: Callable[[SourceTableSchema], DataFrame]
) -> None:
    write_tasks = [
        partial(
            write_parquet, load_table(table).select(*table.columns), crawl.path(table)
        )
        for table in SOURCE_TABLES
    ]
    run_concurrently(crawl.spark, write_tasks)


def load_dumps(spark: SparkSession, dump_folder: str, output: str) -> Report:
    """Load a folder with one subfolder of SQL dumps per table into a Parquet crawl folder."""
    checked = materialize(dumps.validate_records(read_line_folders(spark, dump_folder)))
    _write_crawl(Crawl(spark, output), partial(dumps.loaded_rows, checked))
    write_parquet(dumps.get_rejected_records(checked), posixpath.join(output, REJECTS))
    return _build_conversion_report(checked)


def load_exports(spark: SparkSession, export_folder: str, output: str) -> Report:
    """Load a folder with one subfolder of SQL-quoted CSV per table into a Parquet crawl folder."""
    lines = read_line_folders(spark, export_folder)
    _write_crawl(Crawl(spark, output), partial(exports.export_table, lines))
    rejects_path = posixpath.join(output, REJECTS)
    write_parquet(exports.get_export_rejects(lines), rejects_path)
    return {
        "Rejected lines": spark.read.parquet(rejects_path)
        .groupBy("source_table")
        .count()
    }
