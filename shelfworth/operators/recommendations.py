"""Item-based app recommendations from co-ownership counts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfworth.functions.kernels import (
    recommend_top_k,
    build_shard_libraries,
    build_matrix_rows,
    compute_section_maxima,
)
from shelfworth.joins import (
    PlayerShards,
    join_catalog,
    skew_aware_join,
    repartition_and_group,
)
from shelfworth.operators.co_ownership import count_owners, build_co_ownership_lists
from shelfworth.operators.frames import union_with_labels
from shelfworth.operators.players import deduplicate_holdings
from shelfworth.operators.ranking import get_top_k
from shelfworth.sources.scratch import materialize

# Smoothing pseudocount added to each app's owner count, so low-support rules do not score highly.
_PRIOR_OWNERS = 20
_HOLDINGS_PER_SHARD = 250_000
_MATRIX_PARTITIONS = 32


def get_listed_holdings(games: DataFrame, apps: DataFrame) -> DataFrame:
    """Return deduplicated holdings of listed apps, so library size is bounded by catalog size."""
    return join_catalog(
        deduplicate_holdings(games), apps.select("appid"), "left_semi"
    ).drop("sightings")


class CoOwnershipRules(NamedTuple):
    """Owner counts per listed app and the output of ``co_ownership.build_co_ownership_lists``."""

    owners: DataFrame
    lists: DataFrame


def build_co_ownership_rules(holdings: DataFrame, apps: DataFrame) -> CoOwnershipRules:
    """Build the owner counts and co-ownership lists for ``recommend_apps``, without pruning."""
    owner_counts = (
        apps.select("appid")
        .distinct()
        .join(count_owners(holdings), "appid", "left")
        .fillna(0)
    )
    return CoOwnershipRules(
        materialize(owner_counts), build_co_ownership_lists(holdings)
    )


def recommend_apps(
    holdings: DataFrame,
    players: DataFrame,
    rules: CoOwnershipRules,
    k: int = 10,
    max_broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Recommend the top ``k`` unowned apps for each player. ``players`` must be distinct.

    ``holdings`` is the stored or materialized output of ``get_listed_holdings``. Each owned app
    adds to a candidate's score the share of its owners who also own the candidate, weighted by
    playtime. Ties are broken by higher owner count, then by lower app ID.

    The app-by-app matrix does not grow with the number of players. If it fits in
    ``max_broadcast_bytes``, it is broadcast once to avoid shuffling partial scores. Otherwise a
    join produces the same result.
    """
    playtime_weight = "1 + 0.1D * log1p(greatest(minutes, 0) / 60)"
    weighted_holdings = join_catalog(holdings, rules.owners).selectExpr(
        "steamid",
        "appid",
        f"({playtime_weight}) / (owners + {_PRIOR_OWNERS}) AS weight",
    )
    num_apps, max_owners = rules.owners.selectExpr(
        "count(*)", "coalesce(max(owners), 0)"
    ).first()
    dtype = np.min_scalar_type(max_owners)
    if num_apps * num_apps * dtype.itemsize > max_broadcast_bytes:
        return _recommend_via_join(
            players.join(weighted_holdings, "steamid", "left"), rules, k
        )

    ranked_app_ids, matrix = _build_dense_model(rules, dtype)
    broadcast_model = holdings.sparkSession.sparkContext.broadcast(
        {
            "chart": ranked_app_ids,
            "shared": matrix,
            "peaks": compute_section_maxima(matrix),
        }
    )
    shards = PlayerShards(holdings.sparkSession, holdings.count(), _HOLDINGS_PER_SHARD)
    # Equal IDs hash to the same shard only if they have the same data type.
    steamid = F.col("steamid").cast("bigint")
    sharded_players, sharded_holdings = (
        shards.deal(df.withColumn("steamid", steamid))
        for df in (players, weighted_holdings)
    )
    return sharded_players.cogroup(sharded_holdings).applyInArrow(
        lambda ids, rows: recommend_top_k(
            build_shard_libraries(ids, rows), k=k, **broadcast_model.value
        ),
        "steamid bigint, position int, appid bigint, score double",
    )


def _build_dense_model(
    rules: CoOwnershipRules, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return app IDs by descending owner count, and the dense co-ownership matrix in that order."""
    sort_keys = [("owners", "descending"), ("appid", "ascending")]
    ranked_app_ids = rules.owners.toArrow().sort_by(sort_keys)["appid"].to_numpy()
    keyed_lists = rules.lists.withColumn(
        "part", F.expr(f"pmod(xxhash64(appid), {_MATRIX_PARTITIONS})")
    )
    matrix_rows = repartition_and_group(
        keyed_lists, ["part"], _MATRIX_PARTITIONS
    ).applyInArrow(
        lambda lists: build_matrix_rows(lists, ranked_app_ids, dtype),
        "place int, cells binary",
    )
    matrix = np.zeros((len(ranked_app_ids), len(ranked_app_ids)), dtype)
    for row_index, row_bytes in zip(*matrix_rows.toArrow().columns):
        matrix[row_index.as_py()] = np.frombuffer(row_bytes.as_buffer(), dtype)
    return ranked_app_ids, matrix


def _recommend_via_join(
    libraries: DataFrame, rules: CoOwnershipRules, k: int
) -> DataFrame:
    """Compute recommendations with joins, falling back to popular apps.

    The (library size + k) most-owned apps are added as zero-score candidates, since at least k of
    them are not in the player's library.
    """
    popularity_rank = F.row_number().over(Window.orderBy(F.desc("owners"), "appid"))
    ranked_apps = materialize(
        rules.owners.select("appid", popularity_rank.alias("place"))
    )
    fallback_counts = libraries.groupBy("steamid").agg(
        F.expr(f"int(count(appid)) + {k:d} AS places")
    )
    fallback_ranks = fallback_counts.selectExpr(
        "steamid", "explode(sequence(1, places)) AS place"
    )
    fallback_candidates = skew_aware_join(fallback_ranks, ranked_apps, "place")
    scores = (
        skew_aware_join(libraries, rules.lists, "appid")
        .selectExpr(
            "steamid", "weight", "inline(arrays_zip(others, shared)) AS (appid, owners)"
        )
        .selectExpr("steamid", "appid", "weight * owners AS vote")
        .union(fallback_candidates.selectExpr("steamid", "appid", "0D"))
        .groupBy("steamid", "appid")
        .agg(F.expr("round(sum(vote), 9) AS score"))
        .join(libraries, ["steamid", "appid"], "left_anti")
    )
    top_k = get_top_k(
        skew_aware_join(scores, ranked_apps, "appid"),
        ["steamid"],
        [F.desc("score"), "place"],
        k,
    )
    return top_k.select("steamid", "position", "appid", "score")


def evaluate_hit_rate(holdings: DataFrame, apps: DataFrame, k: int = 10) -> DataFrame:
    """Evaluate leave-one-out hit rate at ``k`` against a best-seller baseline.

    One app, chosen by hash, is held out from every library of two or more apps before training.
    """
    holdout_df = materialize(
        holdings.groupBy("steamid")
        .agg(
            F.expr("min_by(appid, xxhash64(steamid, appid)) AS appid"),
            F.expr("count(*) AS apps"),
        )
        .filter("apps > 1")
        .drop("apps")
    )
    train_df = materialize(holdings.join(holdout_df, holdout_df.columns, "left_anti"))
    rules = build_co_ownership_rules(train_df, apps)
    baseline_rules = rules._replace(lists=rules.lists.limit(0))

    def evaluate_model(model: CoOwnershipRules) -> DataFrame:
        recommendations = recommend_apps(
            train_df, holdout_df.select("steamid"), model, k
        )
        return holdout_df.join(recommendations, holdout_df.columns, "left").selectExpr(
            "count(*) AS players",
            "count(position) AS hits",
            "try_divide(count(position), count(*)) AS hit_rate",
        )

    return union_with_labels(
        "model",
        {
            "co_ownership": evaluate_model(rules),
            "best_sellers": evaluate_model(baseline_rules),
        },
    )
