"""Tests that evaluate the trained models on holdout data or against simple baselines."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfworth.functions.kernels import summed_tiles
from shelfworth.operators import co_ownership, recommendations
from shelfworth.plans import common_sql, crawls, crawls_sql, models
from shelfworth.plans.common_sql import exact_quantile
from shelfworth.sources.scratch import materialize
from tests.comparing import assert_rows_equal, count_shuffled_rows, fetch_sql_rows
from tests.made_up import create_df

HOLDOUT_PLAYERS_SQL = f"""
WITH worth AS (SELECT * FROM ({common_sql.WORTH}) WHERE NetWorth IS NOT NULL)
SELECT steamid, NetWorth > (SELECT {exact_quantile("NetWorth", 0.9)} FROM worth),
       (SELECT coalesce(sum(playtime_forever), 0) FROM games WHERE steamid = worth.steamid),
       (SELECT count(DISTINCT groupid) FROM group_memberships WHERE steamid = worth.steamid),
       (SELECT count(DISTINCT steamid_b) FROM friends WHERE steamid_a = worth.steamid)
FROM worth WHERE ('0x' || left(md5('42:' || steamid), 8))::BIGINT % 100 >= 70 ORDER BY steamid"""


def compute_roc_auc(scores, is_top):
    score_diffs = scores[is_top][:, None] - scores[~is_top][None, :]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def test_top_spender_auc_is_comparable_to_best_single_feature(spark, any_crawl):
    expected = fetch_sql_rows(any_crawl, HOLDOUT_PLAYERS_SQL)
    scored = sorted(models.top_spender_prediction(spark, any_crawl).collect())
    assert [row[:2] for row in scored] == [row[:2] for row in expected]
    assert all(0 <= row.score <= 1 for row in scored)
    is_top = np.array([row.is_top for row in scored], dtype=bool)
    if is_top.sum() >= 100:
        features = np.array([row[2:] for row in expected], dtype=float).T
        baseline_auc = max(compute_roc_auc(values, is_top) for values in features)
        assert (
            compute_roc_auc(np.array([row.score for row in scored]), is_top)
            >= baseline_auc - 0.005
        )


def compute_centroid_distances(points, labels):
    """Return each point's squared distances to its assigned and nearest centroids."""
    unique_labels, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in unique_labels]
    )
    squared_distances = ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    return squared_distances[
        np.arange(len(points)), assignments
    ], squared_distances.min(axis=1)


def test_taste_clusters_converge_and_match_or_beat_top_genre_baseline(spark, any_crawl):
    players_sql = f"""
    SELECT * EXCLUDE (NumberOfGamesOwned, Games, NumberOfGames)
    FROM ({common_sql.WORTH}) JOIN ({common_sql.GAMES_AND_GENRES}) USING (steamid) ORDER BY 1"""
    expected = [row for row in fetch_sql_rows(any_crawl, players_sql) if any(row[2:])]
    clustered = sorted(models.genre_taste_clusters(spark, any_crawl).collect())
    assert_rows_equal(
        [(row.steamid, row.NetWorth) for row in clustered],
        [row[:2] for row in expected],
    )
    if not expected:
        return
    genre_counts = np.array([row[2:] for row in expected], dtype=float)
    genre_shares = genre_counts / genre_counts.sum(axis=1, keepdims=True)
    clusters = np.array([row.cluster for row in clustered])
    assert set(clusters) <= set(range(8))
    assert len({*map(tuple, genre_shares)}) == len(
        {(*shares, c) for shares, c in zip(genre_shares, clusters)}
    )

    assigned_dist, nearest_dist = compute_centroid_distances(genre_shares, clusters)
    assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.98
    top_genres = genre_shares.argmax(axis=1)
    most_common = [genre for genre, _ in Counter(sorted(top_genres)).most_common(7)]
    baseline_dist, _ = compute_centroid_distances(
        genre_shares, np.where(np.isin(top_genres, most_common), top_genres, -1)
    )
    assert assigned_dist.sum() <= baseline_dist.sum() + 1e-9


def test_recommends_up_to_ten_unowned_catalog_apps_per_player(spark, any_crawl):
    catalog_apps = {
        appid for (appid,) in fetch_sql_rows(any_crawl, "SELECT appid FROM app_id_info")
    }
    libraries = dict(
        fetch_sql_rows(
            any_crawl, "SELECT steamid, list(appid) FROM games GROUP BY steamid"
        )
    )
    recs_by_player = defaultdict(list)
    for row in sorted(models.game_recommendations(spark, any_crawl).collect()):
        recs_by_player[row.steamid].append(row)
    assert set(recs_by_player) <= set(libraries)
    for steamid, library in libraries.items():
        unowned_apps, rows = catalog_apps - set(library), recs_by_player[steamid]
        assert [row.position for row in rows] == list(
            range(1, min(10, len(unowned_apps)) + 1)
        )
        assert len({row.appid for row in rows} & unowned_apps) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "joined"])
def test_every_co_owned_app_contributes_to_score(spark, broadcast_bytes):
    rng, apps = random.Random(3), range(45)
    libraries = [
        {app: rng.randrange(999) for app in rng.sample(apps[:42], n)} for n in range(41)
    ]
    owners = [
        {p for p, library in enumerate(libraries) if app in library} for app in apps
    ]
    expected = []
    for player, library in enumerate(libraries):
        scores = dict.fromkeys(set(apps) - library.keys(), 0.0)
        for app, minutes in library.items():
            weight = (1 + 0.1 * math.log1p(minutes / 60)) / (len(owners[app]) + 20)
            for other in scores:
                scores[other] += weight * len(owners[app] & owners[other])
        ranked = sorted(
            scores, key=lambda app: (-round(scores[app], 9), -len(owners[app]), app)
        )
        expected += [
            (player, i, app, scores[app]) for i, app in enumerate(ranked[:10], start=1)
        ]

    rows = [
        (p, *holding)
        for p, library in enumerate(libraries)
        for holding in library.items()
    ]
    holdings = create_df(spark, "steamid bigint, appid bigint, minutes bigint", rows)
    rules = recommendations.build_co_ownership_rules(
        holdings, create_df(spark, "appid bigint", zip(apps))
    )
    players = spark.range(len(libraries)).toDF("steamid")
    assert_rows_equal(
        recommendations.recommend_apps(holdings, players, rules, 10, broadcast_bytes),
        expected,
    )


def test_recommendations_for_selected_players_shuffle_each_holding_once(spark):
    rows = [
        (player, (player + offset) % 30, 60)
        for player in range(20)
        for offset in range(15)
    ]
    holdings = materialize(
        create_df(spark, "steamid bigint, appid bigint, minutes bigint", rows)
    )
    rules = recommendations.build_co_ownership_rules(
        holdings, create_df(spark, "appid bigint", zip(range(30)))
    )
    players = create_df(spark, "steamid int", zip(range(5, 22)))
    recs = recommendations.recommend_apps(holdings, players, rules)
    assert Counter(row.steamid for row in recs.collect()) == dict.fromkeys(
        range(5, 22), 10
    )
    assert count_shuffled_rows(recs) <= len(rows) + 17


def test_co_ownership_counting_passes_no_null_lists_to_arrow(spark, monkeypatch):
    def validate_batch(batch):
        if any(column.null_count for column in batch.columns):
            raise ValueError("a null list was sent")
        return batch

    monkeypatch.setattr(
        co_ownership,
        "summed_tiles",
        lambda batches: summed_tiles(map(validate_batch, batches)),
    )
    holdings = create_df(
        spark, "steamid bigint, appid bigint", [(1, 7), (1, 8), (2, 7), (2, 8), (3, 7)]
    )
    actual = co_ownership.build_co_ownership_lists(holdings, holdings_per_shard=2)
    assert_rows_equal(actual, [(7, [8], [2]), (8, [7], [2])])


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, sample_crawl):
    rows = models.recommendation_hit_rate(spark, sample_crawl).collect()
    rates = {row.model: row for row in rows}
    assert rates["co_ownership"].players == rates["best_sellers"].players > 3000
    assert rates["co_ownership"].hit_rate > 1.2 * rates["best_sellers"].hit_rate > 0.2


def test_hit_rate_without_players(spark, empty_crawl):
    expected = [("co_ownership", 0, 0, None), ("best_sellers", 0, 0, None)]
    assert_rows_equal(models.recommendation_hit_rate(spark, empty_crawl), expected)


def test_spend_forecast_is_comparable_to_linear_regression_on_library_size(
    spark, any_crawl
):
    players_sql = f"""
    SELECT steamid, CASE WHEN spend IS NULL THEN 'unlabeled'
        WHEN ('0x' || left(md5('42:' || steamid), 8))::BIGINT % 100 < 70 THEN 'train'
        ELSE 'test' END, spend, apps
    FROM (SELECT steamid, count(DISTINCT appid) AS apps FROM games GROUP BY steamid)
    LEFT JOIN ({crawls_sql.SPENDING_BETWEEN_CRAWLS}) USING (steamid) ORDER BY steamid"""
    expected, actual = fetch_sql_rows(any_crawl, players_sql), crawls.spend_forecast(
        spark, any_crawl
    )
    actual = sorted(actual.collect())
    assert_rows_equal([row[:3] for row in actual], [row[:3] for row in expected])
    train, test = (
        np.array([row[1] == split for row in expected]) for split in ("train", "test")
    )
    assert all((row.predicted_spend is not None) == train.any() for row in actual)
    if test.sum() >= 100:
        spend, app_counts = np.array([row[2:] for row in expected], dtype=float).T
        baseline = np.polyval(
            np.polyfit(app_counts[train], spend[train], 1), app_counts
        )
        predicted = np.array([row.predicted_spend for row in actual])
        assert np.linalg.norm((predicted - spend)[test]) <= 1.05 * np.linalg.norm(
            (baseline - spend)[test]
        )
