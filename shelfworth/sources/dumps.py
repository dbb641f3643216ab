"""Parse SQL dumps that contain one multi-row ``INSERT`` per line.

The input is a DataFrame of lines (see ``shelfworth.sources.lines``). Lines are independent,
so parsing requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.functions.records import (
    first_field,
    is_complete_insert,
    is_insert_start,
    extract_records,
)
from shelfworth.schemas import SOURCE_TABLES, SourceTableSchema
from shelfworth.sources.lines import (
    cast_record_fields,
    matches_source_schema,
    filter_by_table,
)

LINEAGE_COLUMNS = ("line_id", "tuple_no")
REJECTS_DDL = (
    "source_table string, file_name string, line_id bigint, tuple_no int, reason string, "
    "text string"
)


def _explode_tuples(lines: DataFrame) -> DataFrame:
    """One row per tuple. A broken statement is one row with its text and no ``tuple_no``."""
    line = F.col("line_text")
    statements = lines.filter(is_insert_start(line)).withColumn(
        "whole", is_complete_insert(line)
    )
    records = F.when(F.col("whole"), extract_records(line)).otherwise(F.array(line))
    source_columns = ("source_table", "file_name", "line_id")
    return statements.select(
        *source_columns, "whole", F.posexplode(records).alias("position", "record")
    ).selectExpr(*source_columns, "if(whole, position + 1, NULL) AS tuple_no", "record")


def parse_sql_dump_rows(lines: DataFrame) -> DataFrame:
    """Extract each tuple from complete statements as raw text, keyed by its first field."""
    line = F.col("line_text")
    records = F.posexplode(extract_records(line)).alias("position", "record")
    return (
        lines.filter(is_complete_insert(line))
        .select("line_id", "source_table", records)
        .select(
            "line_id",
            F.expr("position + 1 AS tuple_no"),
            "source_table",
            first_field(F.col("record")).alias("record_key"),
            "record",
        )
    )


def validate_records(
    lines: DataFrame, tables: Sequence[SourceTableSchema] = SOURCE_TABLES
) -> DataFrame:
    """All tuples and broken statements, with ``fits`` true for those that can be loaded."""
    is_valid = F.col("tuple_no").isNotNull() & matches_source_schema(
        F.col("record"), tables
    )
    return _explode_tuples(lines).withColumn("fits", is_valid)


def loaded_rows(checked: DataFrame, table: SourceTableSchema) -> DataFrame:
    """Cast one table's valid rows from ``validate_records``, keeping the lineage columns."""
    return cast_record_fields(
        filter_by_table(checked, table).filter("fits"), table, keep=LINEAGE_COLUMNS
    )


def get_rejected_records(checked: DataFrame) -> DataFrame:
    """Return records that failed validation, with their source location and rejection reason."""
    return checked.filter("NOT fits").selectExpr(
        "source_table",
        "file_name",
        *LINEAGE_COLUMNS,
        "if(tuple_no IS NULL, 'broken statement', 'tuple does not fit') AS reason",
        "record AS text",
    )


def load_sql_dump_table(lines: DataFrame, table: SourceTableSchema) -> DataFrame:
    """Load one table directly from dump lines."""
    return loaded_rows(validate_records(filter_by_table(lines, table), [table]), table)


def audit_sql_dump(lines: DataFrame) -> DataFrame:
    """Count complete, malformed and non-INSERT lines, and valid and rejected tuples, per file."""
    line = F.col("line_text")
    records = F.when(is_complete_insert(line), extract_records(line))
    exploded_records = lines.withColumn("statement", is_insert_start(line)).select(
        "source_table",
        "file_name",
        "statement",
        F.posexplode_outer(records).alias("position", "record"),
    )
    return (
        exploded_records.withColumn("fits", matches_source_schema(F.col("record")))
        .groupBy("source_table", "file_name")
        .agg(
            F.expr("count_if(coalesce(position, 0) = 0) AS line_count"),
            F.expr("count_if(position = 0) AS whole_statements"),
            F.expr("count_if(statement AND position IS NULL) AS broken_statements"),
            F.expr("count_if(NOT statement) AS other_lines"),
            F.expr("count_if(fits) AS fitting_tuples"),
            F.expr("count(position) - count_if(fits) AS rejected_tuples"),
        )
    )
