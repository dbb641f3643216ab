"""Test that incremental table updates are idempotent, order-independent and crash-safe."""

import random
from datetime import timedelta
from itertools import groupby, zip_longest
from pathlib import Path

import pytest

from shelfworth import schemas
from shelfworth.jobs import refresh, updates
from shelfworth.operators import crawls
from shelfworth.operators.players import player_net_worth
from shelfworth.plans import crawls_sql
from shelfworth.sources.tables import Crawl
from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.made_up import START_TIME, make_edge_case_tables, create_df, write_text_files
from tests.stopping import stopped_before_marking


@pytest.fixture
def crawl(spark, awkward_crawl):
    return Crawl(spark, awkward_crawl)


@pytest.fixture
def dumps(tmp_path):
    return write_text_files(
        tmp_path / "dumps", make_edge_case_tables()[schemas.DUMP_LINES]
    )


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def test_merge_recovers_from_crash_and_is_idempotent(spark, crawl, dumps, store):
    def merge():
        return updates.merge_games(
            spark, crawl.path(schemas.GAMES), f"{dumps}/Games", store
        )

    table = updates.ownership_table(spark, store)
    with stopped_before_marking("ownership/_commits/0000000001"):
        merge()
    assert_rows_equal(table.read().select("crawl").distinct(), [(0,)])

    expected = fetch_sql_rows(crawl.folder, crawls_sql.MERGE_GAMES_CRAWL)
    for expected_inserts in (sum(row[-1] == "inserted" for row in expected), 0):
        outcome_counts = dict(merge()["Outcomes"].collect())
        assert outcome_counts.get("inserted", 0) == expected_inserts
        assert_rows_equal(
            table.read().select(*schemas.GAMES.columns), [row[:-1] for row in expected]
        )
    reasons_df = updates.rejects_table(spark, store).read().select("reason").distinct()
    assert_rows_equal(reasons_df, [("broken statement",), ("tuple does not fit",)])


def test_reprice_recovers_from_crash_between_table_commits(spark, crawl, dumps, store):
    def reprice():
        input_paths = crawl.path(schemas.GAMES), crawl.path(schemas.APPS)
        return updates.reprice(spark, *input_paths, f"{dumps}/App_ID_Info", store)[
            "Revalued"
        ].first()

    with stopped_before_marking("PlayerNetWorth/_commits/0000000001"):
        reprice()
    catalog_df = updates.catalog_table(spark, store).read()
    file_listings = []
    for expected_updates in (
        len(fetch_sql_rows(crawl.folder, crawls_sql.REVALUE_AFTER_PRICE_CHANGES)),
        0,
    ):
        assert reprice().players == expected_updates
        assert_rows_equal(updates.catalog_table(spark, store).read(), catalog_df)
        stored_df = updates.net_worth_table(spark, store).read()
        assert_rows_equal(stored_df, player_net_worth(crawl.games, catalog_df))
        file_listings.append(sorted(Path(store).rglob("*")))
    assert file_listings[0] == file_listings[1]


def test_history_is_order_independent_idempotent_and_crash_safe(
    spark, crawl, dumps, store, tmp_path
):
    exports_dir = write_text_files(
        tmp_path / "exports", make_edge_case_tables()[schemas.CSV_LINES]
    )
    updates.track_profiles(spark, store, dump=f"{dumps}/Player_Summaries")
    with stopped_before_marking("/history/"):
        updates.track_profiles(spark, store, profiles=crawl.path(schemas.PROFILES))
    for _ in range(2):
        updates.track_profiles(spark, store, export=f"{exports_dir}/Player_Summaries")
        history_df = updates.history_table(spark, store).read()
        assert_rows_equal(
            history_df, fetch_sql_rows(crawl.folder, crawls_sql.PROFILE_HISTORY)
        )
    rejects_df = updates.rejects_table(spark, store).read()
    assert rejects_df.filter("reason = 'line does not fit'").count() == 4


def test_history_tracks_reverted_names_within_and_across_days(spark):
    rng = random.Random(6)
    observations, expected = [], []
    for player in range(40):
        hours = sorted(rng.sample(range(120), rng.randrange(1, 60)))
        snapshots = [
            (START_TIME + timedelta(hours=hour), rng.choice(["a", "a", None]))
            for hour in hours
        ]
        observations += [
            (player, timestamp, name, None) for timestamp, name in snapshots
        ]
        changes = [
            next(run) for _, run in groupby(snapshots, key=lambda snapshot: snapshot[1])
        ]
        for (valid_from, name), (valid_to, _) in zip_longest(
            changes, changes[1:], fillvalue=(None, None)
        ):
            expected.append((player, valid_from, valid_to, name, None))
    history_df = crawls.build_profile_history(
        create_df(spark, crawls.OBSERVATION_DDL, observations)
    )
    assert_rows_equal(history_df, expected)


def test_refresh_recovers_from_crash_and_rerun_is_noop(spark, crawl, dumps, store):
    with stopped_before_marking("inputs/games/_commits/0000000001"):
        refresh.refresh_reports(spark, crawl.folder, dumps, store)
    assert refresh.read_latest_results(spark, store) is None
    changes_df, totals_df = refresh.refresh_reports(
        spark, crawl.folder, dumps, store
    ).values()
    assert_rows_equal(
        changes_df, fetch_sql_rows(crawl.folder, crawls_sql.REFRESH_REPORTS_AFTER_CRAWL)
    )
    assert totals_df.filter("row_count > 0").count() == len(schemas.RESULT_TABLES)

    files_before = sorted(Path(store).rglob("*"))
    rerun_changes_df, _ = refresh.refresh_reports(
        spark, crawl.folder, dumps, store
    ).values()
    assert rerun_changes_df.filter(
        "NOT (old_members, old_worth) <=> (new_members, new_worth)"
    ).isEmpty()
    assert sorted(Path(store).rglob("*")) == files_before
