"""Shared file source and exactly-once micro-batch processing for streaming jobs."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfworth.schemas import TableSchema
from shelfworth.sources.folders import HadoopPath

_MAX_BYTES_PER_BATCH = 256 << 30
_CHECKPOINT_DIR = "_checkpoint"


def read_stream(
    spark: SparkSession,
    path: str,
    table: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream.

    Batch size is capped so that little work is lost if the job stops while processing a backlog.
    """
    if HadoopPath(spark, path).is_file():
        # The file source requires a directory or a glob pattern.
        parent_dir, filename = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + filename + "}")
    # By default, Spark ignores files modified over a week before the newest file it has seen.
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH).parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under ``<store>/<name>``.

    The checkpoint is stored in the same directory because batch IDs are only meaningful for the
    tables they were committed to.
    """

    name: ClassVar[str]

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.folder = posixpath.join(store, self.name)

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, name)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch. Must be idempotent under full or partial replay."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at the interval ``every`` if given."""
        entries = HadoopPath(self.spark, self.folder).children()
        if entries and _CHECKPOINT_DIR not in entries:
            # Batch IDs would restart from zero, and the tables would skip new batches as replays.
            raise RuntimeError(
                f"{self.folder} has tables but no checkpoint; use a new store"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.path(_CHECKPOINT_DIR)
        )
        return writer.foreachBatch(self.apply).trigger(**trigger).start()

    def run(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Start the query and block until it terminates."""
        self.start(stream_df, every).awaitTermination()
