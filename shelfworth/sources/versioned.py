"""Versioned Parquet tables with incremental, exactly-once batch commits.

Each batch is written to its own versioned directory and becomes visible only once its marker
exists in ``_commits``. Write cost therefore scales with the batch, not the table; partial writes
are never read; and replayed commits are skipped. Concurrent writers are not supported.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworth.joins import skew_aware_join, split_by_keys
from shelfworth.schemas import TableSchema
from shelfworth.sources.folders import HadoopPath
from shelfworth.sources.scratch import materialize, release

# Compact batches into a new snapshot once both their count and their size relative to the base
# data reach these thresholds. The size threshold bounds write amplification.
_BATCHES_PER_SNAPSHOT = 8
_SNAPSHOT_GROWTH_RATIO = 0.25

_BUCKET_DIR_PATTERN = re.compile(r"bucket_of_(\d+)=(\d+)")


class AppendTable:
    """An append-only table, read as the union of its committed batches.

    With ``bucket_by``, rows are hash-bucketed on that column into subdirectories, one per shuffle
    partition of the session. Reads filtered on that column with ``only`` skip the other buckets.
    """

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, bucket_by: str | None = None
    ):
        self._spark = spark
        self._path = path
        self._bucket_by = bucket_by
        self._layout = TableSchema(posixpath.basename(path), ddl)
        self._commits = HadoopPath(spark, posixpath.join(path, "_commits"))

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max(map(_parse_part_version, self._commits.children()), default=-1)

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as batch ``version``, unless the table is at or past that version."""
        if version > self.version():
            self._write(self._batch(df, version), version, "batch")

    def read(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read version ``as_of`` (default: latest), filtered to the keys in ``only`` if given."""
        return self._scan(self._parts(as_of), only)

    def read_batch(self, version: int) -> DataFrame:
        """Read the rows committed in a single batch."""
        return self._scan(
            [posixpath.join(self._path, _format_part_name(version, "batch"))]
        )

    def _batch(self, df: DataFrame, version: int) -> DataFrame:
        return df

    def _write(self, df: DataFrame, version: int, part_type: str) -> None:
        part = _format_part_name(version, part_type)
        typed_df = df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self._layout.types.items()
            )
        )
        writer = typed_df.write
        if self._bucket_by:
            num_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            bucket_col = f"bucket_of_{num_buckets}"
            bucketed_df = typed_df.withColumn(
                bucket_col, self._bucket(num_buckets)
            ).hint("rebalance", bucket_col)
            writer = bucketed_df.write.partitionBy(bucket_col)
        writer.mode("overwrite").parquet(posixpath.join(self._path, part))
        (self._commits / part).touch()

    def _parts(self, as_of: int | None = None) -> list[str]:
        """Return the paths of the latest snapshot and all subsequent batches."""
        parts: list[str] = []
        for part in self._commits.children():
            if as_of is None or _parse_part_version(part) <= as_of:
                parts = [part] if part.endswith("snapshot") else [*parts, part]
        return [posixpath.join(self._path, part) for part in parts]

    def _scan(self, parts: list[str], only: DataFrame | None = None) -> DataFrame:
        if only is not None and only.columns == [self._bucket_by]:
            parts = self._touched_buckets(parts, only)
        df = self._spark.read.schema(self._layout.ddl).parquet(
            *parts, recursiveFileLookup=True
        )
        return (
            df if only is None else skew_aware_join(df, only, only.columns, "left_semi")
        )

    def _bucket(self, num_buckets: int) -> Column:
        key = F.col(self._bucket_by).cast(self._layout.types[self._bucket_by])
        return F.pmod(F.xxhash64(key), F.lit(num_buckets))

    def _touched_buckets(self, parts: list[str], keys_df: DataFrame) -> list[str]:
        @cache
        def get_bucket_ids(num_buckets: int) -> set[int]:
            return {
                bucket
                for (bucket,) in keys_df.select(self._bucket(num_buckets))
                .distinct()
                .collect()
            }

        paths = []
        for part in parts:
            matches = map(
                _BUCKET_DIR_PATTERN.fullmatch, HadoopPath(self._spark, part).children()
            )
            if bucket_matches := [m for m in matches if m]:
                bucket_dirs = (
                    m[0]
                    for m in bucket_matches
                    if int(m[2]) in get_bucket_ids(int(m[1]))
                )
                paths += (posixpath.join(part, name) for name in bucket_dirs)
            else:
                paths.append(part)
        return paths


class MergeTable(AppendTable):
    """A merge-on-read table that combines rows with the same key using ``merge``.

    ``merge`` must preserve the schema and be associative, like sum or max: its result must not
    depend on how the input was grouped into earlier merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        merge: Callable[[DataFrame], DataFrame],
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path, ddl, bucket_by)
        self._merge = merge

    def commit(self, df: DataFrame, version: int) -> None:
        super().commit(df, version)
        parts = self._parts()
        if len(parts) > _BATCHES_PER_SNAPSHOT:
            base_size, *delta_sizes = (
                HadoopPath(self._spark, part).size() for part in parts
            )
            if sum(delta_sizes) >= base_size * _SNAPSHOT_GROWTH_RATIO:
                self.compact()

    def read(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        parts = self._parts(as_of)
        df = self._scan(parts, only)
        return self._merge(df) if len(parts) > 1 else df

    def compact(self) -> None:
        """Compact all batches into a snapshot that can be read without a shuffle."""
        parts = self._parts()
        if len(parts) > 1:
            self._write(self._merge(self._scan(parts)), self.version(), "snapshot")

    def superseded(self) -> list[str]:
        """List directories that no new reader or restart needs, for a retention job to delete."""
        active_parts = {*self._parts(), *self._parts(self.version() - 1)}
        committed_parts = (
            posixpath.join(self._path, part) for part in self._commits.children()
        )
        return [part for part in committed_parts if part not in active_parts]

    def _batch(self, df: DataFrame, version: int) -> DataFrame:
        return self._merge(df)


class SumTable(MergeTable):
    """A table that sums all non-key columns per key."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, key: str, bucketed: bool = False
    ):
        super().__init__(spark, path, ddl, self._sums, key if bucketed else None)
        self._key = key

    def _sums(self, df: DataFrame) -> DataFrame:
        measure_cols = (name for name in self._layout.columns if name != self._key)
        return df.groupBy(self._key).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )


class UpsertTable(MergeTable):
    """A table in which a batch's rows replace all existing rows with the same key.

    Reads and upserts shuffle little more than the rows whose keys appear in later batches.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str, key: str):
        super().__init__(spark, path, f"{ddl}, version bigint", self._newest)
        self._key = key

    def read(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        parts = self._parts(as_of)
        if only is not None or len(parts) < 2:
            return super().read(as_of, only).drop("version")
        base_df = self._scan(parts[:1]).dropna(subset=self._key)
        updates_df = self._scan(parts[1:])
        candidates_df, unchanged_df = split_by_keys(base_df, updates_df, [self._key])
        return unchanged_df.unionByName(
            self._newest(candidates_df.unionByName(updates_df))
        ).drop("version")

    def replace(self, df: DataFrame) -> None:
        """Upsert the rows of new or changed keys as the next batch, if there are any."""
        df = materialize(df)
        existing_df = self.read(only=df.select(self._key).distinct())
        signed_df = df.withColumn("sign", F.lit(1)).unionByName(
            existing_df.withColumn("sign", F.lit(-1))
        )
        net_counts_df = signed_df.groupBy(*df.columns).agg(
            F.expr("sum(sign) AS balance")
        )
        changed_keys_df = (
            net_counts_df.filter("balance != 0").select(self._key).distinct()
        )
        changed_df = materialize(
            skew_aware_join(df, changed_keys_df, self._key, "left_semi")
        )
        if not changed_df.isEmpty():
            self.commit(changed_df, self.version() + 1)
        release(df, changed_df)

    def _batch(self, df: DataFrame, version: int) -> DataFrame:
        return df.withColumn("version", F.lit(version).cast("bigint"))

    def _scan(self, parts: list[str], only: DataFrame | None = None) -> DataFrame:
        df = super()._scan(parts)
        if only is None:
            return df
        candidates_df, _ = split_by_keys(df, only, only.columns)
        return skew_aware_join(candidates_df, only, only.columns, "left_semi")

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_versions_df = df.groupBy(self._key).agg(
            F.max("version").alias("version")
        )
        return skew_aware_join(
            df, latest_versions_df, latest_versions_df.columns, "left_semi"
        )


def _format_part_name(version: int, part_type: str) -> str:
    return f"{version:010d}-{part_type}"


def _parse_part_version(part: str) -> int:
    return int(part.partition("-")[0])
