"""Parse legacy exports: CSV files with a header row and SQL-quoted values.

A standard CSV parser would treat the string ``'NULL'`` as null and leave escapes undecoded.
Every function takes a DataFrame of lines (see ``shelfworth.sources.lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.functions.records import decode_fields, fits
from shelfworth.functions.text import try_cast_strict
from shelfworth.schemas import SOURCE_TABLES, SourceTableSchema
from shelfworth.sources.lines import (
    cast_record_fields,
    matches_source_schema,
    filter_by_table,
)

_ZERO_TIMESTAMP = "0000-00-00 00:00:00"


def export_table(lines: DataFrame, table: SourceTableSchema) -> DataFrame:
    """Parse each of the table's valid export lines into a typed row."""
    records = filter_by_table(lines, table).selectExpr("line_text AS record")
    return cast_record_fields(
        records.filter(fits(F.col("record"), len(table.columns))), table
    )


def get_export_rejects(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither their table's header nor a valid record."""
    line = F.col("line_text")
    headers = [f"{table.dump_name} {table.header}" for table in SOURCE_TABLES]
    is_header = F.concat_ws(" ", "source_table", line).isin(headers)
    return lines.filter(~is_header & ~matches_source_schema(line))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all values, per table and column position."""
    line, field = F.col("line_text"), F.col("field")
    types = ("bigint", "double", "timestamp", "string")
    type_index = (
        F.when(field.isNull() | (field == _ZERO_TIMESTAMP), None)
        .when(field.rlike(r"\A-?[0-9]{1,18}\z"), types.index("bigint"))
        .when(field.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"), types.index("double"))
        .when(
            try_cast_strict(field, "timestamp_ntz").isNotNull(),
            types.index("timestamp"),
        )
        .otherwise(types.index("string"))
    )
    # Integers widen to doubles. Any other mix of types falls back to string.
    is_compatible = (F.max("kind") <= types.index("double")) | (
        F.min("kind") == F.max("kind")
    )
    inferred_type = F.when(is_compatible, F.lit(list(types))[F.max("kind")]).otherwise(
        "string"
    )
    return (
        lines.filter(matches_source_schema(line))
        .select(
            "source_table", F.posexplode(decode_fields(line)).alias("index", "field")
        )
        .select(
            "source_table", F.expr("index + 1 AS position"), type_index.alias("kind")
        )
        .groupBy("source_table", "position")
        .agg(
            inferred_type.alias("inferred_type"),
            F.expr("count(kind) AS present_values"),
            F.expr("count_if(kind IS NULL) AS missing_values"),
        )
    )
