"""Join and grouping utilities that handle data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

CATALOG_BROADCAST_SETTING = "spark.shelfworth.catalogBroadcastBytes"
_CATALOG_BROADCAST_BYTES = 32 << 20
TASK_SOURCE_SETTING = "spark.shelfworth.sourceBytesPerTask"
# IDs take tens of times more space in a hash table or sort buffer than in Parquet.
_TASK_SOURCE_BYTES = 3 << 20
_UNKNOWN_BYTES = 2**63 - 1
_FILTER_WORDS = 1 << 19


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` so that adaptive query execution (AQE) can split a hot key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Neither holds next to an aggregation on
    the join key, as with most joins here. Joining on a derived copy of the key satisfies both.
    A side below Spark's broadcast threshold is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    derived_keys = {f"_{key}": f"greatest({key}, {key}) AS _{key}" for key in join_keys}
    left_df = df.selectExpr("*", *derived_keys.values())
    right_df = lookup_df.selectExpr(
        f"* EXCEPT ({', '.join(join_keys)})", *derived_keys.values()
    )
    return left_df.join(right_df, list(derived_keys), how).drop(*derived_keys)


def join_catalog(df: DataFrame, catalog_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join catalog data on ``appid`` using ``join_small``."""
    return join_small(df, catalog_df, "appid", how)


def join_small(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run ``skew_aware_join``, broadcasting ``lookup_df`` if its source files are small enough.

    Deciding up front avoids a shuffle of ``df`` that Spark would start before discovering that an
    aggregated lookup table is small.
    """
    broadcast_threshold = df.sparkSession.conf.get(
        CATALOG_BROADCAST_SETTING, str(_CATALOG_BROADCAST_BYTES)
    )
    if _estimate_source_bytes(lookup_df) <= int(broadcast_threshold):
        lookup_df = F.broadcast(lookup_df)
    return skew_aware_join(df, lookup_df, on, how)


def _estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` without running a job. Unknown sizes count as huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def _reads_only_stored_tables(df: DataFrame) -> bool:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        leaves.apply(i).nodeName() == "LogicalRelation" for i in range(leaves.size())
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], words: int = _FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not.

    Only the candidate matches then need a shuffle for an exact join. The keys are broadcast as a
    Bloom filter of at most ``words`` 64-bit words, regardless of key count; a saturated filter
    only adds false positives. Each output scans both inputs.
    """
    column_types = dict(df.dtypes)
    hash_sql = (
        f"xxhash64({', '.join(f'CAST({key} AS {column_types[key]})' for key in on)})"
    )
    word_index = F.expr(f"pmod({hash_sql}, {words:d}) AS _word")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_df = keys_df.groupBy(word_index).agg(
        F.expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    joined_df = df.select("*", word_index).join(F.broadcast(bloom_df), "_word", "left")
    might_match = F.expr(f"(~coalesce(_bits, 0L) & ({bitmask_sql})) = 0")
    return joined_df.filter(might_match).select(*df.columns), joined_df.filter(
        ~might_match
    ).select(*df.columns)


def salt_groups(
    df: DataFrame, keys: Sequence[str], item_col: str, slice_size: int
) -> DataFrame:
    """Add ``group_size`` and a ``slice`` salt that evenly buckets each group's distinct items.

    A bucket has at most about ``slice_size`` rows, so it is safe to collect. Scans ``df`` twice.
    """
    group_sizes_df = df.groupBy(*keys).agg(F.count(item_col).alias("group_size"))
    num_salts_sql = f"ceil(group_size / {slice_size:d})"
    return skew_aware_join(df, group_sizes_df, keys).withColumn(
        "slice", F.expr(f"pmod(xxhash64({item_col}), {num_salts_sql})")
    )


def explode_salts(group_size_col: str, slice_size: int) -> Column:
    """Replicate a row once per salt value that ``salt_groups`` uses for a group of that size."""
    return F.expr(f"explode(sequence(0, ceil({group_size_col} / {slice_size:d}) - 1))")


def tiled_pairs(
    df: DataFrame, keys: Sequence[str], item_col: str, slice_size: int = 256
) -> DataFrame:
    """Pair items that share a key as ``<item_col>_a < <item_col>_b``, keeping the other columns.

    This is the probe step of a similarity join and should run after candidate filtering. Each pair
    of salt buckets is a separate join key, so a hot key is distributed across many tasks.
    """
    salted_df = salt_groups(df, keys, item_col, slice_size).filter("group_size > 1")
    salted_df = salted_df.withColumn(
        "other_slice", explode_salts("group_size", slice_size)
    )
    right_df = salted_df.selectExpr(
        *keys,
        f"{item_col} AS {item_col}_b",
        "slice AS other_slice",
        "other_slice AS slice",
    )
    # Force a sort-merge join: a broadcast would leave all of a bucket's pairs in the task that
    # generated them.
    return (
        salted_df.withColumnRenamed(item_col, f"{item_col}_a")
        .join(right_df.hint("merge"), [*keys, "slice", "other_slice"])
        .filter(f"{item_col}_a < {item_col}_b")
        .drop("group_size", "slice", "other_slice")
    )


def repartition_by_group_count(
    df: DataFrame, keys: Sequence[str], num_groups: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` for compute-heavy groups. ``num_groups`` is an estimated count.

    Otherwise AQE would coalesce the groups into a few partitions based on their size in bytes.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, 2 * spark.sparkContext.defaultParallelism)
    return df.repartition(
        min(num_partitions, 2 * num_groups) if num_groups else num_partitions, *keys
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], expansion_factor: float = 1
) -> DataFrame:
    """Repartition by ``keys`` for an aggregation that buffers nearly all of its input rows.

    AQE would size the partitions by compressed bytes, causing spills. Instead, the partition count
    scales with the source tables of ``df``, falling back to ``repartition_by_group_count`` if Spark
    has no reliable size estimate. ``expansion_factor`` scales the size for rows that grow wider
    downstream.
    """
    spark = df.sparkSession
    source_bytes = _estimate_source_bytes(df)
    if source_bytes >= _UNKNOWN_BYTES or not _reads_only_stored_tables(df):
        return repartition_by_group_count(df, keys)
    bytes_per_task = int(spark.conf.get(TASK_SOURCE_SETTING, str(_TASK_SOURCE_BYTES)))
    num_partitions = max(
        math.ceil(source_bytes * expansion_factor / bytes_per_task),
        2 * spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)


def repartition_and_group(
    df: DataFrame, keys: Sequence[str], num_groups: int | None = None
) -> GroupedData:
    """Apply ``repartition_by_group_count``, then group by the same keys."""
    return repartition_by_group_count(df, keys, num_groups).groupBy(*keys)


class PlayerShards:
    """Hash-partitions players into bounded-size shards for UDFs that process one at a time."""

    def __init__(self, spark: SparkSession, num_rows: int, rows_per_shard: int):
        self._cores = spark.sparkContext.defaultParallelism
        self._count = max(self._cores, math.ceil(num_rows / rows_per_shard))

    def deal(self, df: DataFrame) -> GroupedData:
        """Assign each row a ``shard`` by hashing its ``steamid``, then group by shard."""
        shard_sql = f"int(pmod(xxhash64(steamid), {self._count})) AS shard"
        return self.group(df.selectExpr("*", shard_sql))

    def copy_to_all(self, model_df: DataFrame) -> GroupedData:
        """Replicate the rows to every shard for cogrouping, without a broadcast."""
        explode_shards_sql = f"explode(sequence(0, {self._count - 1})) AS shard"
        if self._count > self._cores:
            model_df = model_df.repartition(self._cores)
        return self.group(model_df.selectExpr("*", explode_shards_sql))

    def group(self, df: DataFrame) -> GroupedData:
        """Group rows by their existing ``shard`` column."""
        return repartition_and_group(df, ["shard"], self._count)
