"""Helpers for comparing DataFrames with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from shelfworth.schemas import CSV_LINES, DUMP_LINES, SOURCE_TABLES

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(crawl_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a crawl directory."""
    connection = duckdb.connect()
    for table in (*SOURCE_TABLES, DUMP_LINES, CSV_LINES):
        path = Path(crawl_dir, f"{table.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table.name)
    return connection


def fetch_sql_rows(crawl_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(crawl_dir) as connection:
        return connection.sql(sql).fetchall()


def _normalize_value(value):
    if isinstance(value, Decimal):
        return float(value)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        # Sort by doubles last because they may differ by rounding error.
        return 1, tuple(
            map(_sort_key, sorted(value, key=lambda cell: isinstance(cell, float)))
        )
    return (0, "") if value is None else (2, repr(value))


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def normalize_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as a sorted list of tuples, converting decimals to floats and lists to tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(_normalize_value, rows), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = normalize_rows(actual), normalize_rows(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _values_equal(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; (actual, expected): {mismatches[:3]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, crawl_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on the crawl."""
    with connect_duckdb(crawl_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype))
            for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types)), (
            actual.dtypes,
            types,
        )
        assert_rows_equal(actual, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the rows shuffled when ``df`` runs with AQE and automatic broadcast joins disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records = metric.get().value() if metric.isDefined() else 0
        return records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(df.sparkSession, overrides):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
