"""App co-ownership: pairwise similarity and frequent itemset mining."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.functions.kernels import (
    hash_to_block,
    grow_bundles,
    owner_bitmaps,
    summed_tiles,
    build_tile_payloads,
)
from shelfworth.joins import PlayerShards, skew_aware_join, repartition_by_group_count
from shelfworth.operators.ranking import get_top_k
from shelfworth.sources.scratch import materialize

# Approximate upper bound on the number of apps per block when splitting libraries.
APPS_PER_BLOCK = 2_048
_HOLDINGS_PER_BUCKET = 4_096
_TILE = ("block", "other_block")


def libraries(games: DataFrame) -> DataFrame:
    """Distinct ``steamid, appid``, listed in the catalog or not, materialized for repeated use."""
    return materialize(
        games.filter("appid IS NOT NULL").select("steamid", "appid").distinct()
    )


def count_owners(holdings: DataFrame) -> DataFrame:
    """Return ``appid, owners`` for the output of ``libraries``."""
    return holdings.groupBy("appid").agg(F.expr("count(*) AS owners"))


def build_co_ownership_lists(
    holdings: DataFrame,
    min_shared: int = 1,
    best: int | None = None,
    apps_per_block: int = APPS_PER_BLOCK,
    holdings_per_shard: int = 16_000_000,
) -> DataFrame:
    """List co-owned apps (``others``) and their ``shared`` owner counts, in several rows per app.

    Multiplies the player-by-app matrix by its transpose in tiles. Apps are hashed into blocks.
    Each task accumulates its holdings for a pair of blocks into one matrix and emits it once,
    regardless of input size. Libraries are shuffled in batches, never as app pairs, and very large
    ones are split across tiles like any other. If ``best`` is set, each row keeps only that many
    apps with the highest Jaccard similarity, which is sufficient for a top-k ranking.
    """
    owner_counts = materialize(
        count_owners(holdings).filter(f"owners >= {min_shared:d}")
    )
    num_apps, num_holdings = owner_counts.selectExpr(
        "count(*)", "coalesce(sum(owners), 0)"
    ).first()
    num_cores = holdings.sparkSession.sparkContext.defaultParallelism
    num_shards = min(max(1, math.ceil(num_holdings / holdings_per_shard)), num_cores)
    # With few shards, use smaller blocks so there are enough tiles to keep every core busy.
    num_blocks = max(
        1, math.ceil(num_apps / apps_per_block), math.isqrt(4 * num_cores // num_shards)
    )
    block = hash_to_block(F.col("appid"), num_blocks).alias("block")

    # Group libraries by bucket rather than by player to reduce Spark's per-row overhead.
    num_buckets = max(2 * num_cores, math.ceil(num_holdings / _HOLDINGS_PER_BUCKET))
    tile_inputs = (
        skew_aware_join(
            holdings.filter("steamid IS NOT NULL"), owner_counts, "appid", "left_semi"
        )
        .groupBy(F.expr(f"pmod(xxhash64(steamid), {num_buckets}) AS bucket"))
        .agg(*(F.collect_list(name).alias(name) for name in ("steamid", "appid")))
        .withColumn("shard", F.expr(f"bucket * {num_shards} DIV {num_buckets}"))
        .mapInArrow(
            lambda batches: build_tile_payloads(batches, num_blocks),
            "block bigint, other_block bigint, shard bigint, pack binary",
        )
    )
    block_apps = owner_counts.groupBy(block).agg(
        F.expr("sort_array(collect_list((appid, owners))) AS apps")
    )
    block_apps = block_apps.selectExpr(
        "block", "apps.appid AS apps", "apps.owners AS owners"
    )
    headers = block_apps.selectExpr(
        "*", f"explode(sequence(block, {num_blocks - 1})) AS other_block"
    ).join(block_apps.toDF("other_block", "other_apps", "other_owners"), "other_block")

    def partition_by_tile(df: DataFrame, num_shards: int) -> DataFrame:
        shard_headers = headers.selectExpr(
            "*", f"explode(sequence(0, {num_shards - 1})) AS shard"
        )
        combined = df.unionByName(shard_headers, allowMissingColumns=True)
        # Spark's Arrow conversion takes quadratic time in the number of consecutive null arrays.
        array_columns = [
            name for name, dtype in combined.dtypes if dtype.startswith("array")
        ]
        combined = combined.withColumns(
            {name: F.coalesce(name, F.array()) for name in array_columns}
        )
        if "pack" in combined.columns:
            combined = combined.withColumn("pack", F.coalesce("pack", F.lit(b"")))
        partitioned = repartition_by_group_count(
            combined, [*_TILE, "shard"], math.comb(num_blocks + 1, 2) * num_shards
        )
        return partitioned.sortWithinPartitions(*_TILE, F.size("owners") == 0)

    if num_shards > 1:
        tile_inputs = partition_by_tile(tile_inputs, num_shards).mapInArrow(
            lambda batches: (tile.partial_rows() for tile in summed_tiles(batches)),
            "block bigint, other_block bigint, apps array<bigint>, other_apps array<bigint>, "
            "shared array<bigint>",
        )
    return partition_by_tile(tile_inputs.withColumn("shard", F.lit(0)), 1).mapInArrow(
        lambda batches: (
            batch
            for tile in summed_tiles(batches)
            for batch in tile.final_rows(min_shared, best)
        ),
        "appid bigint, others array<bigint>, shared array<bigint>",
    )


def shared_owners(
    holdings: DataFrame, min_shared: int = 2, **tiling_options: int
) -> DataFrame:
    """Explode ``build_co_ownership_lists`` into app pairs, in both orders, with owner counts."""
    pairs = build_co_ownership_lists(holdings, min_shared, **tiling_options).selectExpr(
        "appid", "inline(arrays_zip(others, shared)) AS (other_appid, shared_owners)"
    )
    owner_counts = count_owners(holdings)
    pairs_with_counts = skew_aware_join(pairs, owner_counts, "appid")
    return skew_aware_join(
        pairs_with_counts,
        owner_counts.toDF("other_appid", "other_owners"),
        "other_appid",
    )


def find_co_owned_apps(
    holdings: DataFrame, k: int = 10, min_shared: int = 2
) -> DataFrame:
    """For each app in ``libraries``, return the top ``k`` apps by Jaccard similarity of owners."""
    scored = shared_owners(holdings, min_shared, best=k).selectExpr(
        "appid",
        "other_appid",
        "shared_owners",
        "shared_owners / (owners + other_owners - shared_owners) AS jaccard",
    )
    top_pairs = get_top_k(scored, ["appid"], [F.desc("jaccard"), "other_appid"], k)
    return top_pairs.select(
        "appid", "position", "other_appid", "shared_owners", "jaccard"
    )


def find_frequent_bundles(
    holdings: DataFrame,
    min_support: float = 0.005,
    min_owners: int = 10,
    players_per_shard: int = 500_000,
    broadcast_bundles: int = 1_000_000,
) -> DataFrame:
    """Find all sets of two or more apps in ``libraries`` that meet both frequency thresholds.

    Each pass extends the previous pass's frequent bundles by one app. Candidates are counted on
    each player shard's bitmaps and then summed, so task memory depends on the shard size. By
    contrast, MLlib's FP-growth builds trees that grow with the total number of players.
    """
    num_players = holdings.select("steamid").distinct().count()
    min_count = max(min_owners, math.ceil(Fraction(str(min_support)) * num_players))
    shards = PlayerShards(holdings.sparkSession, num_players, players_per_shard)
    frequent_apps = materialize(count_owners(holdings).filter(f"owners >= {min_count}"))
    bitmaps = materialize(
        shards.deal(
            skew_aware_join(holdings, frequent_apps, "appid", "left_semi")
        ).applyInArrow(owner_bitmaps, "shard int, appid bigint, bitmap binary")
    )
    level = frequent_bundles = frequent_apps.selectExpr(
        "array(appid) AS appids", "owners"
    )
    while not level.isEmpty():
        candidates = _count_candidate_bundles(
            shards, bitmaps, level, broadcast_bundles
        ).groupBy("appids")
        level = materialize(
            candidates.agg(F.expr("sum(owners) AS owners")).filter(
                f"owners >= {min_count}"
            )
        )
        frequent_bundles = frequent_bundles.union(level)
    return frequent_bundles.filter("size(appids) > 1").selectExpr(
        "appids",
        "size(appids) AS bundle_size",
        "owners",
        f"try_divide(owners, {num_players}L) AS support",
    )


def _count_candidate_bundles(
    shards: PlayerShards, bitmaps: DataFrame, level: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Count next-level candidates per shard, broadcasting ``level`` if it is small enough."""
    schema = "appids array<bigint>, owners bigint"
    by_shard = shards.group(bitmaps)
    if level.count() > broadcast_limit:
        return by_shard.cogroup(shards.copy_to_all(level)).applyInArrow(
            grow_bundles, schema
        )
    bundles = level.sparkSession.sparkContext.broadcast(
        level.select("appids").toArrow()
    )
    return by_shard.applyInArrow(
        lambda shard: grow_bundles(shard, bundles.value), schema
    )
