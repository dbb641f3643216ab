"""Streaming ingestion of dump lines into typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from shelfworth.schemas import SOURCE_TABLES, SourceTableSchema
from shelfworth.session import run_concurrently
from shelfworth.sources.dumps import (
    REJECTS_DDL,
    validate_records,
    loaded_rows,
    get_rejected_records,
)
from shelfworth.sources.versioned import AppendTable
from shelfworth.streaming.base import StreamJob


class DumpIngestStreamJob(StreamJob):
    """Appends each valid record to its table exactly once and routes the rest to ``rejects``."""

    name = "dump_ingest"

    def table(self, table: SourceTableSchema) -> AppendTable:
        ddl = f"line_id bigint, tuple_no int, {table.ddl}"
        return AppendTable(self.spark, self.path(table.dump_name), ddl)

    def rejects(self) -> AppendTable:
        return AppendTable(self.spark, self.path("rejects"), REJECTS_DDL)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_records(batch_df).persist()
        try:
            has_rows_exprs = (
                f"any(fits AND source_table = '{t.dump_name}')" for t in SOURCE_TABLES
            )
            has_rejects, *has_rows_flags = validated_df.selectExpr(
                "any(NOT fits)", *has_rows_exprs
            ).first()
            commits = [
                partial(
                    self.table(table).commit, loaded_rows(validated_df, table), batch_id
                )
                for table, has_rows in zip(SOURCE_TABLES, has_rows_flags)
                if has_rows
            ]
            if has_rejects:
                commits.append(
                    partial(
                        self.rejects().commit,
                        get_rejected_records(validated_df),
                        batch_id,
                    )
                )
            run_concurrently(batch_df.sparkSession, commits)
        finally:
            validated_df.unpersist()
