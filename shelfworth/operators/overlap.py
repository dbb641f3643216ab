"""Similarity joins for groups with shared members and players with similar libraries.

Each join filters down to a small set of candidate pairs, then computes their exact overlap.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfworth.joins import skew_aware_join, tiled_pairs
from shelfworth.operators.co_ownership import APPS_PER_BLOCK, count_owners
from shelfworth.operators.ranking import get_top_k
from shelfworth.sources.scratch import materialize

# Sort key that defines a total order on players by their number of group memberships.
_BUSYNESS = "struct(joined, steamid)"
_CROWDED_BUCKET = 32
_BAND_WIDTH = 8


def compute_group_overlap(
    memberships: DataFrame, worth: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Find group pairs sharing at least ``min_shared`` members, with those members' net worth.

    Uses an exact prefix-filter join. Candidate generation excludes each group's suffix: the
    ``min_shared - 1`` members with the most memberships, who would generate the most pairs.
    Qualifying pairs still match on a prefix member, and suffix members are then looked up for
    the candidate pairs only.
    """
    distinct_memberships = (
        memberships.filter("groupid IS NOT NULL")
        .select("groupid", "steamid")
        .distinct()
    )
    players = distinct_memberships.groupBy("steamid").agg(
        F.expr("count(groupid) AS joined")
    )
    players = players.join(worth.select("steamid", "NetWorth"), "steamid", "left")
    members = materialize(skew_aware_join(distinct_memberships, players, "steamid"))
    groups = materialize(_build_prefix_filter(members, min_shared))

    prefix_members = skew_aware_join(members, groups, "groupid").filter(
        f"joined > 1 AND {_BUSYNESS} <= cut"
    )
    candidates = (
        tiled_pairs(
            prefix_members.select("steamid", "groupid", "NetWorth"),
            ["steamid"],
            "groupid",
        )
        .groupBy("groupid_a", "groupid_b")
        .agg(
            F.expr("count(*) AS shared_members"),
            F.expr("sum(NetWorth) AS shared_worth"),
        )
    )
    for side in ("a", "b"):
        group_attributes = groups.toDF(
            *(f"{column}_{side}" for column in groups.columns)
        )
        candidates = skew_aware_join(candidates, group_attributes, f"groupid_{side}")
    for suffix_index in range(min_shared - 1):
        candidates = _count_suffix_match(candidates, members, suffix_index)
    return candidates.filter(f"shared_members >= {min_shared:d}").selectExpr(
        "groupid_a",
        "groupid_b",
        "shared_members",
        "shared_members / (size_a + size_b - shared_members) AS jaccard",
        "shared_worth",
    )


def _build_prefix_filter(members: DataFrame, min_shared: int) -> DataFrame:
    """Return each group's ``size``, suffix members (``aside``) and last prefix sort key (``cut``).

    Groups with fewer than ``min_shared`` members are excluded.
    """
    group_sizes = members.groupBy("groupid").agg(F.expr("count(*) AS size"))
    return (
        get_top_k(
            members, ["groupid"], [F.desc("joined"), F.desc("steamid")], min_shared
        )
        .groupBy("groupid")
        .agg(
            F.expr(f"min({_BUSYNESS}) AS cut"),
            F.expr(
                f"collect_list(steamid) FILTER (WHERE position < {min_shared:d}) AS aside"
            ),
        )
        .join(group_sizes.filter(f"size >= {min_shared:d}"), "groupid")
    )


def _count_suffix_match(
    candidates: DataFrame, members: DataFrame, place: int
) -> DataFrame:
    """Add the suffix member at index ``place`` to a pair's totals if they are in both groups.

    Uses the suffix of the group with the lower ``cut``. Shared members up to that cutoff were
    counted during candidate generation, so any others must be in this suffix.
    """
    lookups = candidates.selectExpr(
        "*",
        f"if(cut_a <= cut_b, aside_a, aside_b)[{place}] AS steamid",
        "if(cut_a <= cut_b, groupid_b, groupid_a) AS groupid",
    )
    updates = {
        "shared_members": F.expr("shared_members + nvl2(joined, 1, 0)"),
        "shared_worth": F.expr(
            "coalesce(shared_worth + NetWorth, shared_worth, NetWorth)"
        ),
    }
    lookup_results = skew_aware_join(lookups, members, ["groupid", "steamid"], "left")
    return lookup_results.withColumns(updates).select(*candidates.columns)


def find_similar_libraries(
    ownership: DataFrame,
    threshold: float = 0.8,
    min_apps: int = 20,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Find pairs of ``co_ownership.libraries`` with Jaccard similarity of at least ``threshold``.

    Only libraries with at least ``min_apps`` apps are compared. Identical libraries are always
    found, and are deduplicated to one representative before the search. MinHash LSH generates
    the other candidates, with a false negative rate of ``miss_rate`` at the threshold. Whether a
    pair is found depends only on its two libraries. All duplicates and candidates are verified
    against their apps, so the reported values are exact.
    """
    assignments = materialize(_group_identical_libraries(ownership, min_apps))
    identical_pairs = tiled_pairs(assignments, ["kind"], "steamid").selectExpr(
        "steamid_a", "steamid_b", "apps AS shared_apps", "1D AS jaccard"
    )
    similar_pairs = _find_similar_representatives(
        ownership, assignments.filter("steamid = kind"), threshold, miss_rate
    )
    for side in ("a", "b"):
        players = assignments.selectExpr(
            f"kind AS kind_{side}", f"steamid AS player_{side}"
        )
        similar_pairs = skew_aware_join(similar_pairs, players, f"kind_{side}")
    return identical_pairs.unionByName(
        similar_pairs.selectExpr(
            "least(player_a, player_b) AS steamid_a",
            "greatest(player_a, player_b) AS steamid_b",
            "shared_apps",
            "shared_apps / either AS jaccard",
        )
    )


def _group_identical_libraries(ownership: DataFrame, min_apps: int) -> DataFrame:
    """Return ``steamid, apps, kind``, where ``kind`` is a representative player with the same apps.

    Libraries are grouped by fingerprint, then verified against their representative. On a hash
    collision, the mismatched library becomes its own representative.
    """
    fingerprints = (
        ownership.groupBy("steamid")
        .agg(
            F.expr("count(*) AS apps"),
            F.expr("bit_xor(xxhash64(1, appid)) AS hash_1"),
            F.expr("bit_xor(xxhash64(2, appid)) AS hash_2"),
        )
        .filter(f"apps >= {min_apps:d}")
    )
    join_keys = ("apps", "hash_1", "hash_2")
    representatives = fingerprints.groupBy(*join_keys).agg(
        F.expr("min(steamid) AS kind")
    )
    candidates = materialize(
        skew_aware_join(fingerprints, representatives, join_keys).select(
            "steamid", "apps", "kind"
        )
    )
    apps_to_verify = skew_aware_join(
        ownership, candidates.filter("steamid != kind"), "steamid"
    )
    unmatched_apps = skew_aware_join(
        apps_to_verify,
        ownership.withColumnRenamed("steamid", "kind"),
        ["kind", "appid"],
        "anti",
    )
    collisions = unmatched_apps.selectExpr("steamid", "steamid AS own_kind").distinct()
    return candidates.join(collisions, "steamid", "left").selectExpr(
        "steamid", "apps", "coalesce(own_kind, kind) AS kind"
    )


def _find_similar_representatives(
    ownership: DataFrame, representatives: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Find similar pairs of distinct libraries.

    Returns ``kind_a, kind_b``, intersection size (``shared_apps``) and union size (``either``).
    """
    (max_apps,) = representatives.selectExpr("coalesce(max(apps), 1)").first()
    block = F.expr(
        f"pmod(xxhash64(appid), {math.ceil(max_apps / APPS_PER_BLOCK)}) AS block"
    )
    library_blocks = materialize(
        skew_aware_join(ownership, representatives, "steamid")
        .groupBy("kind", block, "apps")
        .agg(F.expr("collect_list(appid) AS ids"))
    )
    exact_threshold = Fraction(str(threshold))
    bands = _split_skewed_buckets(
        _compute_minhash_bands(library_blocks, threshold, miss_rate),
        library_blocks,
        exact_threshold,
    )
    candidates = (
        tiled_pairs(bands, ["bucket"], "kind").select("kind_a", "kind_b").distinct()
    )
    left_blocks = skew_aware_join(
        candidates, library_blocks.toDF("kind_a", "block", "apps_a", "ids_a"), "kind_a"
    )
    return (
        skew_aware_join(
            left_blocks,
            library_blocks.toDF("kind_b", "block", "apps_b", "ids_b"),
            ["kind_b", "block"],
        )
        .groupBy("kind_a", "kind_b", "apps_a", "apps_b")
        .agg(F.expr("sum(size(array_intersect(ids_a, ids_b))) AS shared_apps"))
        .withColumn("either", F.expr("apps_a + apps_b - shared_apps"))
        .filter(
            f"shared_apps * {exact_threshold.denominator} >= either * {exact_threshold.numerator}"
        )
    )


def _compute_minhash_bands(
    library_blocks: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return ``kind, bucket`` for each LSH band, using enough bands to meet ``miss_rate``."""
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie strictly between 0 and 1")
    band_width = _BAND_WIDTH
    num_bands = math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_width)))
    minhash_sql = ", ".join(
        f"min(xxhash64(band * {band_width} + {i}, appid))" for i in range(band_width)
    )
    return materialize(
        library_blocks.selectExpr(
            "kind", "ids", f"explode(sequence(1, {num_bands})) AS band"
        )
        .selectExpr("kind", "band", "explode(ids) AS appid")
        .groupBy("kind", "band")
        .agg(F.expr(f"xxhash64({minhash_sql}) AS bucket"))
        .drop("band")
    )


def _split_skewed_buckets(
    bands: DataFrame, library_blocks: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split skewed LSH buckets by their libraries' rarest apps without losing similar pairs.

    Buckets become skewed when otherwise different libraries share a set of popular apps. Similar
    libraries must also share an app in their prefixes: the rarest ``1 - threshold`` fraction of
    each library's apps, plus one.
    """
    skewed_buckets = materialize(
        bands.groupBy("bucket").count().filter(f"count > {_CROWDED_BUCKET}")
    )
    if skewed_buckets.isEmpty():
        return bands
    skewed_bands = skew_aware_join(bands, skewed_buckets, "bucket", "left_semi")
    library_apps = skew_aware_join(
        library_blocks, skewed_bands, "kind", "left_semi"
    ).selectExpr("*", "explode(ids) AS appid")
    rarity_rank = F.row_number().over(
        Window.partitionBy("kind").orderBy("owners", "appid")
    )
    max_distance = 1 - threshold
    prefix_apps = (
        skew_aware_join(library_apps, count_owners(library_apps), "appid")
        .withColumn("rarity", rarity_rank)
        .filter(
            f"(rarity - 1L) * {max_distance.denominator} <= apps * {max_distance.numerator}"
        )
    )
    split_bands = skewed_bands.join(prefix_apps, "kind").selectExpr(
        "kind", "xxhash64(bucket, appid) AS bucket"
    )
    return materialize(
        skew_aware_join(bands, skewed_buckets, "bucket", "left_anti").unionByName(
            split_bands
        )
    )
