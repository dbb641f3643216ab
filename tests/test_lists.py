"""Tests for partition sizing and edge-case rows when building tables with array columns."""

import math
import os
import re

import pytest

from shelfworth import joins, schemas
from shelfworth.operators import genres
from shelfworth.plans import groups, groups_sql
from shelfworth.sources.scratch import materialize
from shelfworth.sources.tables import Crawl, ResultStore
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    settings,
)
from tests.made_up import create_df


def get_fixed_shuffle_partitions(df):
    """Map partition keys to partition counts for the shuffles that AQE cannot coalesce."""
    plan = re.sub(r"#\d+L?", "", get_executed_plan(df))
    matches = re.findall(
        r"hashpartitioning\(([\w, ]+), (\d+)\), REPARTITION_BY_NUM", plan
    )
    return {keys: int(partitions) for keys, partitions in matches}


def configure_task_count(spark, path, num_tasks):
    """Return a settings context in which the file at ``path`` yields about ``num_tasks`` tasks."""
    bytes_per_task = math.ceil(os.path.getsize(path) / num_tasks)
    return settings(spark, {joins.TASK_SOURCE_SETTING: str(bytes_per_task)})


@pytest.fixture
def many_tasks(spark):
    return 3 * spark.sparkContext.defaultParallelism


@pytest.fixture
def catalog(spark):
    """App 10 has two genres, 20 is duplicated, 30 has a null genre and 40 has no genre rows."""
    app_rows = [(app, "1.00") for app in (10, 20, 20, 30, 40, None)]
    genre_rows = [
        (10, "Action"),
        (10, "RPG"),
        (20, "Action"),
        (30, None),
        (None, "RPG"),
    ]
    return (
        create_df(spark, "appid bigint, price string", app_rows),
        create_df(spark, "appid bigint, genre string", genre_rows),
    )


@pytest.mark.parametrize("times", [1, 2])
def test_partition_count_scales_with_ownership_rows(
    spark, sample_crawl, many_tasks, times
):
    crawl = Crawl(spark, sample_crawl)
    games = crawl.games if times == 1 else crawl.games.union(crawl.games)
    with configure_task_count(spark, crawl.path(schemas.GAMES), many_tasks):
        shuffles = get_fixed_shuffle_partitions(
            genres.player_games_and_genres(games, crawl.apps, crawl.genres)
        )
    assert shuffles == {
        "steamid, appid": times * many_tasks,
        "steamid": times * many_tasks,
    }


def test_partition_count_ignores_unreliable_size_estimate(spark):
    ids = spark.range(10_000)
    overestimated = ids.join(ids, "id").join(ids, "id").localCheckpoint()
    actual = joins.repartition_by_size(overestimated, ["id"])
    baseline = joins.repartition_by_group_count(ids, ["id"])
    assert actual.rdd.getNumPartitions() == baseline.rdd.getNumPartitions()


@pytest.mark.parametrize("broadcast_bytes", [32 << 20, 0])
def test_game_lists_preserve_null_player_ids_and_duplicates(
    spark, catalog, broadcast_bytes
):
    rows = [
        (1, 20),
        (1, 10),
        (1, 10),
        (1, None),
        (None, 30),
        (None, 10),
        (2, 40),
        (3, 99),
    ]
    games = materialize(
        create_df(spark, "steamid bigint, appid bigint", rows + [(4, 30)] * 500)
    )
    with settings(spark, {joins.CATALOG_BROADCAST_SETTING: str(broadcast_bytes)}):
        game_lists = genres.player_games_and_genres(
            games, *catalog, ["Action", "RPG", "null"]
        )
        assert_rows_equal(genres.player_games_and_genres(games.limit(0), *catalog), [])
    assert_rows_equal(
        game_lists,
        [
            (1, 6, [10, 10, 10, 10, 20, 20], 4, 2, 0),
            (None, 3, [10, 10, 30], 1, 1, 1),
            (4, 500, [30] * 500, 0, 0, 500),
        ],
    )


def test_array_statistics_builds_game_lists_in_small_partitions(
    spark, sample_crawl, many_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(groups, "scratch_folder", lambda _: str(tmp_path))
    with configure_task_count(
        spark, Crawl(spark, sample_crawl).path(schemas.GAMES), many_tasks
    ):
        stats = groups.array_statistics(spark, sample_crawl)
    assert_matches_sql(stats, sample_crawl, groups_sql.ARRAY_STATISTICS)

    # Each task writes one file.
    game_lists = ResultStore(spark, str(tmp_path)).read(schemas.GAMES_AND_GENRES)
    players_per_file = [
        count
        for _, count in game_lists.groupBy("_metadata.file_name").count().collect()
    ]
    assert max(players_per_file) < 2 * sum(players_per_file) / many_tasks


@pytest.mark.parametrize(("columns", "times"), [(0, 1), (100, 2)])
def test_partition_count_scales_with_genre_columns(
    spark, sample_crawl, many_tasks, columns, times
):
    crawl = Crawl(spark, sample_crawl)
    labels = [f"Genre{i}" for i in range(columns)]
    with configure_task_count(spark, crawl.path(schemas.GAMES), many_tasks):
        game_lists = genres.player_games_and_genres(
            crawl.games, crawl.apps, crawl.genres, labels
        )
    assert get_fixed_shuffle_partitions(game_lists) == {
        "steamid, appid": many_tasks,
        "steamid": times * many_tasks,
    }
