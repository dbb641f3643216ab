"""Top-spender classification and clustering of players by genre preference."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworth.functions.kernels import nearest_center
from shelfworth.operators.players import with_social_counts
from shelfworth.operators.regression import assemble_features, is_training_row
from shelfworth.operators.spenders import is_above_quantile
from shelfworth.schemas import GENRE_COLUMNS
from shelfworth.sources.scratch import materialize


def predict_top_spenders(
    worth: DataFrame,
    games: DataFrame,
    memberships: DataFrame,
    friends: DataFrame,
    quantile: float = 0.9,
) -> DataFrame:
    """Predict whether each held-out player's net worth is above ``quantile``.

    Returns the actual label ``is_top`` and a ``score`` from a logistic regression on
    log-transformed play time, group count and friend count. The model uses no price features
    and no held-out labels.
    """
    playtime = games.groupBy("steamid").agg(F.expr("sum(playtime_forever) AS minutes"))
    player_metrics = worth.filter("NetWorth IS NOT NULL").join(playtime, "steamid")
    players = materialize(with_social_counts(player_metrics, memberships, friends))

    feature_columns = ("minutes", "groups", "friends")
    log_features = {
        name: F.expr(f"log1p(greatest({name}, 0))") for name in feature_columns
    }
    examples = assemble_features(
        players.withColumns(log_features), feature_columns
    ).select(
        "steamid", "features", is_above_quantile(players, quantile).alias("is_top")
    )
    training = examples.filter(is_training_row()).withColumn(
        "label", F.expr("double(is_top)")
    )
    (base_rate,) = training.agg(F.avg("label")).first()
    held_out = examples.filter(~is_training_row())
    if base_rate in (None, 0, 1):
        return held_out.select(
            "steamid", "is_top", F.lit(base_rate or 0.0).alias("score")
        )
    predictions = (
        LogisticRegression(regParam=1e-4, tol=1e-4).fit(training).transform(held_out)
    )
    return predictions.select(
        "steamid", "is_top", vector_to_array("probability")[1].alias("score")
    )


def cluster_by_genre_mix(
    genre_counts: DataFrame,
    k: int = 8,
    tolerance: float = 0.02,
    columns: Sequence[str] = GENRE_COLUMNS,
) -> DataFrame:
    """Run k-means on each library's genre shares and return ``steamid, cluster``.

    Libraries whose genre counts are all zero are excluded. The initial clusters are the most
    frequent top genres plus one cluster for the rest, and iteration can only improve on them.
    MLlib's estimator does not support custom initialization. Iteration stops once the fraction
    of players closer to another cluster's centroid is at most ``tolerance``.
    """
    columns_sql = ", ".join(f"`{name}`" for name in sorted(columns, key=str.encode))
    genre_shares = materialize(
        genre_counts.selectExpr("steamid", f"array({columns_sql}) AS counts")
        .selectExpr("*", "aggregate(counts, 0L, (a, b) -> a + b) AS total")
        .filter("total > 0")
        .selectExpr(
            "steamid",
            "array_position(counts, array_max(counts)) AS leader",
            "transform(counts, games -> games / total) AS mix",
        )
    )
    top_genres = (
        genre_shares.groupBy("leader")
        .count()
        .orderBy(F.desc("count"), "leader")
        .take(k - 1)
    )
    seed_genres = F.lit([row.leader for row in top_genres]).cast("array<bigint>")
    cluster = F.array_position(seed_genres, F.col("leader")).cast("int")

    centroids, _ = _update_centroids(genre_shares, cluster, cluster, len(columns))
    while centroids:
        next_cluster = _assign_nearest_centroid(centroids)
        next_centroids, reassigned_fraction = _update_centroids(
            genre_shares, next_cluster, cluster, len(columns)
        )
        if reassigned_fraction <= tolerance:
            break
        cluster, centroids = next_cluster, next_centroids
    return genre_shares.select("steamid", cluster.alias("cluster"))


def _update_centroids(
    genre_shares: DataFrame,
    cluster: Column,
    previous_cluster: Column,
    num_features: int,
) -> tuple[dict[int, list[float]], float]:
    """Return each cluster's centroid and the fraction of players whose assignment changed."""
    centroid_sql = ", ".join(f"avg(mix[{i}])" for i in range(num_features))
    rows = (
        genre_shares.select(
            "mix", cluster.alias("cluster"), previous_cluster.alias("before")
        )
        .groupBy("cluster")
        .agg(
            F.expr(f"array({centroid_sql}) AS center"),
            F.expr("count(*) AS players"),
            F.expr("count_if(cluster != before) AS moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in rows) / max(
        1, sum(row.players for row in rows)
    )
    return {row.cluster: row.center for row in sorted(rows)}, reassigned_fraction


def _assign_nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    cluster_ids = pa.array(list(centroids), pa.int32())
    centroid_matrix = np.array(list(centroids.values()))

    @F.arrow_udf("int")
    def assign_cluster(features: pa.Array) -> pa.Array:
        return cluster_ids.take(nearest_center(features, centroid_matrix))

    return assign_cluster("mix")
