"""Test the valuation operators and jobs on a dataset small enough to verify by hand.

App 10 has two genres, app 50 has none, app 40 has no price, and app 99 is missing from the catalog.
Player 5 has no group memberships, player 6 has no profile, and player 7 has no games.
"""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from shelfworth import schemas
from shelfworth.jobs import statistics, valuation
from shelfworth.operators import frames, genres, groups, players
from shelfworth.sources.files import write_csv
from shelfworth.sources.tables import Crawl, ResultStore, read_result, read_source
from tests.comparing import assert_rows_equal
from tests.made_up import (
    FIRST_STEAM_ID,
    create_df,
    make_profile_row,
    sql_record,
    write_crawl,
)

DAY = date(2010, 1, 2)
PRICES = {10: "10.00", 20: "20.00", 30: "0.00", 40: None, 50: "5.00"}
PLAYTIME_MINUTES = {
    1: {10: 100, 20: None, 50: 7},
    2: {30: 50, 99: 9},
    3: {40: None},
    4: {50: 5},
    5: {20: 30},
    6: {10: 1},
}
TABLES = {
    schemas.APPS: [(app, 'a, "b"\nc', "game", price) for app, price in PRICES.items()],
    schemas.GENRES: [
        (10, "Action"),
        (10, "RPG"),
        (20, "Action"),
        (30, "Free to Play"),
        (40, "Odd One"),
    ],
    schemas.GAMES: [
        (player, app, None, minutes, None)
        for player, library in PLAYTIME_MINUTES.items()
        for app, minutes in library.items()
    ],
    schemas.PROFILES: [
        make_profile_row(2, timecreated="NULL"),
        *(
            make_profile_row(player, timecreated="2010-01-02 03:04:05")
            for player in (1, 3, 4, 7)
        ),
        make_profile_row(5, timecreated=" 2010-01-02"),
    ],
    schemas.MEMBERSHIPS: [
        (1, 100),
        (1, 200),
        (2, 100),
        (3, 100),
        (3, 300),
        (4, 200),
        (7, 400),
    ],
}
EXPECTED = {
    schemas.NET_WORTH: [
        (1, 3, 35.0),
        (2, 1, 0.0),
        (3, 1, None),
        (4, 1, 5.0),
        (5, 1, 20.0),
    ]
    + [(6, 1, 10.0)],
    schemas.ACCOUNTS: [
        (1, DAY, 3, 40.0, 200),
        (2, None, 1, 0.0, 50),
        (3, DAY, 1, None, None),
        (5, DAY, 1, 20.0, 30),
    ],
    schemas.GROUP_STATISTICS: [
        (100, 3, 20.0, 40.0, 5 / 3, 5, 125.0, 250),
        (200, 1, 40.0, 40.0, 3.0, 3, 200.0, 200),
        (300, 1, None, None, 1.0, 1, None, None),
    ],
    schemas.USERS: [(1, 2, 3, 200, 40.0), (2, 1, 1, 50, 0.0), (3, 2, 1, None, None)],
    schemas.GROUP_MEMBERS: [(100, [1, 2, 3], 3), (200, [1], 1), (300, [3], 1)],
    schemas.PLAYER_GROUPS: [(1, [100, 200], 2), (2, [100], 1), (3, [100, 300], 2)],
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Crawl(spark, write_crawl(tmp_path_factory.mktemp("store"), TABLES))


@pytest.fixture(scope="module", params=["parquet", "csv"])
def built(request, spark, store, tmp_path_factory):
    """Run the three table-building jobs and return the result store and their reports."""
    base_dir = tmp_path_factory.mktemp("jobs")
    paths = {table: store.path(table) for table in TABLES}
    if request.param == "csv":
        paths = {table: str(base_dir / table.name) for table in TABLES}
        for table, path in paths.items():
            write_csv(store.read(table), path)
    apps_path, genres_path, games_path, profiles_path, memberships_path = paths.values()
    results = ResultStore(spark, str(base_dir / "results"))
    accounts_path = results.path(schemas.ACCOUNTS)
    output_kwargs = {"output": results.folder}
    return results, [
        valuation.value_libraries(spark, games_path, apps_path, **output_kwargs),
        valuation.build_accounts(
            spark, games_path, apps_path, profiles_path, genres_path, **output_kwargs
        ),
        valuation.build_groups(spark, accounts_path, memberships_path, **output_kwargs),
    ]


@pytest.mark.parametrize("table", EXPECTED, ids=lambda table: table.name)
def test_jobs_write_expected_tables(built, table):
    assert_rows_equal(built[0].read(table), EXPECTED[table])


def test_game_is_listed_and_counted_once_per_genre(built):
    stored_df = built[0].read(schemas.GAMES_AND_GENRES)
    assert_rows_equal(
        stored_df.select(
            "steamid", "NumberOfGamesOwned", "Games", "Action", "RPG", "FreetoPlay"
        ),
        [
            (1, 3, [10, 10, 20], 2, 1, 0),
            (2, 1, [30], 0, 0, 1),
            (3, 1, [40], 0, 0, 0),
            (5, 1, [20], 1, 0, 0),
            (6, 2, [10, 10], 1, 1, 0),
        ],
    )


def test_result_tables_respect_file_format_and_max_files(built):
    for table in schemas.RESULT_TABLES:
        files = built[0].read(table).inputFiles()
        assert 1 <= len(files) <= (table.max_files or len(files))
        assert all(
            file.endswith(".parquet" if table.has_lists else ".csv") for file in files
        )


def test_jobs_report_input_statistics(built):
    library_report, account_report, group_report = built[1]
    assert_rows_equal(library_report["Inputs"], [("games", 9), ("apps", 5)])
    assert_rows_equal(
        library_report["Prices"].select("priced", "unpriced", "mean"), [(4, 1, 8.75)]
    )
    assert_rows_equal(
        account_report["Inputs"].filter("input_table = 'profiles'"),
        [("profiles", 6, 1)],
    )
    assert_rows_equal(group_report["Inputs"], [("accounts", 4), ("memberships", 7)])
    assert_rows_equal(
        group_report["Leading groups"]
        .filter("position = 1")
        .select("board", "groupid"),
        [
            ("NumberOfMembers", 100),
            ("AverageMemberNetWorth", 200),
            ("NetWorthOfGroup", 100),
        ],
    )


def test_statistics_jobs_read_result_tables(spark, built):
    results = built[0]
    accounts_path = results.path(schemas.ACCOUNTS)
    users_path = results.path(schemas.USERS)
    reports = {
        **statistics.report_concentration(spark, accounts_path),
        **statistics.report_regression(spark, users_path),
        **statistics.report_correlations(
            spark, results.path(schemas.GROUP_STATISTICS), accounts_path
        ),
        **statistics.report_scenarios(spark, users_path),
        **statistics.report_lists(spark, results.folder),
        **statistics.report_leading_genres(spark, results.folder),
    }
    rows = {title: report_df.collect() for title, report_df in reports.items()}
    assert_rows_equal(rows["Totals"], [(4, 60.0, 100.0, 100.0, "AllUsers")])
    assert rows["Accounts"][-1].summary == "99.9%"
    assert rows["Scenarios"][1] == (5, 160.0, 40.0, -40.0)
    assert {row.top_genre: row.accounts for row in rows["Leading genres"]} == {
        "Action": 2,
        "FreetoPlay": 1,
        "none": 1,
    }
    assert [
        len(rows[title]) for title in ("Deciles", "Correlations", "Model", "Lists")
    ] == [
        10,
        5,
        4,
        3,
    ]


def test_read_result_rejects_schema_mismatch(spark, built):
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_result(spark, built[0].path(schemas.ACCOUNTS), schemas.USERS).collect()


def test_swapped_inputs_raise_instead_of_returning_nulls(spark, store, tmp_path):
    games_path = store.path(schemas.GAMES)
    apps_path = store.path(schemas.APPS)
    with pytest.raises(AnalysisException, match="price"):
        valuation.value_libraries(spark, apps_path, games_path, output=str(tmp_path))


def test_csv_columns_are_resolved_by_name_and_cast(spark, tmp_path):
    (tmp_path / "apps.csv").write_text(
        "Price,extra,Type,APPID,Rating\n9.99,x,game,10,NULL\n"
    )
    apps_df = read_source(spark, str(tmp_path), schemas.APPS)
    assert apps_df.columns == ["appid", "app_type", "price", "rating"]
    assert_rows_equal(apps_df, [(10, "game", "9.99", None)])


def test_find_player_reads_csv_and_parquet(spark, built):
    def find_player_rows(table, steamid):
        (player_df,) = valuation.find_player(
            spark, built[0].path(table), steamid
        ).values()
        return player_df

    assert_rows_equal(find_player_rows(schemas.NET_WORTH, "3"), [(3, 1, None)])
    assert_rows_equal(find_player_rows(schemas.PLAYER_GROUPS, 2), [(2, [100], 1)])
    assert_rows_equal(find_player_rows(schemas.NET_WORTH, 7), [])


def test_once_per_game_ignores_genres(spark, store, tmp_path):
    input_paths = map(
        store.path, (schemas.GAMES, schemas.APPS, schemas.PROFILES, schemas.GENRES)
    )
    valuation.build_accounts(
        spark, *input_paths, output=str(tmp_path), once_per_game=True
    )
    results = ResultStore(spark, str(tmp_path))
    accounts_df = results.read(schemas.ACCOUNTS).filter("steamid IN (1, 4)")
    assert_rows_equal(accounts_df, [(1, DAY, 3, 35.0, 107), (4, DAY, 1, 5.0, 5)])
    libraries_df = results.read(schemas.GAMES_AND_GENRES).filter("steamid IN (1, 4)")
    assert_rows_equal(
        libraries_df.select("Games", "Action"), [([10, 20, 50], 2), ([50], 0)]
    )


def test_all_genres_writes_columns_for_special_character_and_null_labels(
    spark, tmp_path
):
    genre_rows = [(10, "Sci. Fi"), (10, "a`b"), (20, None), (20, "Rôle, (new)")]
    crawl = Crawl(spark, write_crawl(tmp_path, {**TABLES, schemas.GENRES: genre_rows}))
    input_paths = map(
        crawl.path, (schemas.GAMES, schemas.APPS, schemas.PROFILES, schemas.GENRES)
    )
    valuation.build_accounts(spark, *input_paths, output=str(tmp_path), all_genres=True)
    stored_df = spark.read.parquet(str(tmp_path / schemas.GAMES_AND_GENRES.name))
    assert stored_df.columns[3:] == ["Rôle,(new)", "Sci.Fi", "a`b", "null"]
    assert_rows_equal(stored_df.filter("steamid = 6"), [(6, 2, [10, 10], 0, 1, 1, 0)])


def test_legacy_exports_are_valued_and_malformed_lines_quarantined(
    spark, store, tmp_path
):
    lines = [schemas.GAMES.header, *map(sql_record, TABLES[schemas.GAMES]), "1,10"]
    (tmp_path / "games.csv").write_text("\r\n".join(lines))
    export_path = str(tmp_path / "games.csv")
    output_dir = str(tmp_path / "out")
    apps_path = store.path(schemas.APPS)
    valuation.value_libraries(
        spark, export_path, apps_path, output=output_dir, sql_quoted=True
    )
    assert_rows_equal(
        ResultStore(spark, output_dir).read(schemas.NET_WORTH),
        EXPECTED[schemas.NET_WORTH],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/rejects/Games").select("line_text"),
        [("1,10",)],
    )

    valuation.value_export(spark, export_path, apps_path, output=output_dir)
    totals_df = ResultStore(spark, output_dir).read(schemas.EXPORT_NET_WORTH)
    assert_rows_equal(
        totals_df.filter("steamid IN (1, 3)"), [(1, 3, 35.0, 107), (3, 1, None, None)]
    )


def test_genre_columns_are_discovered_from_data(spark, store, awkward_crawl):
    tables = store.games, store.apps, store.genres
    columns = genres.discover_genre_columns(*tables)
    assert columns == ["Action", "FreetoPlay", "OddOne", "RPG"]
    counts_df = genres.count_player_games_by_genre(*tables, columns).filter(
        "steamid IN (1, 3)"
    )
    assert_rows_equal(counts_df, [(1, 2, 0, 0, 1), (3, 0, 0, 1, 0)])

    edge_case_crawl = Crawl(spark, awkward_crawl)
    tables = edge_case_crawl.games, edge_case_crawl.apps, edge_case_crawl.genres
    assert {"Action", "action", "null"} <= set(genres.discover_genre_columns(*tables))


def test_colliding_and_empty_genre_labels_round_trip(spark, tmp_path):
    labels = ["", "ACTION", "Action", "action", "games", "genre_1"]
    genre_rows = [(10, label) for label in labels] + [(10, "action")]
    crawl = Crawl(spark, write_crawl(tmp_path, {**TABLES, schemas.GENRES: genre_rows}))
    input_paths = map(
        crawl.path, (schemas.GAMES, schemas.APPS, schemas.PROFILES, schemas.GENRES)
    )
    valuation.build_accounts(spark, *input_paths, output=str(tmp_path), all_genres=True)
    stored_df = ResultStore(spark, str(tmp_path)).read(schemas.GAMES_AND_GENRES)
    assert stored_df.columns[3:] == [
        "genre_1_",
        "genre_2",
        "Action",
        "genre_4",
        "genre_5",
        "genre_1",
    ]
    assert list(genres.get_genre_columns(stored_df)) == labels
    (top_genres_df,) = statistics.report_leading_genres(spark, str(tmp_path)).values()
    assert_rows_equal(top_genres_df.select("top_genre"), [("action",)])


def test_lookup_preserves_full_steam_id_precision(spark):
    df = create_df(spark, "steamid bigint", [(FIRST_STEAM_ID + i,) for i in range(3)])
    assert_rows_equal(
        players.lookup_player(df, str(FIRST_STEAM_ID + 1)), [(FIRST_STEAM_ID + 1,)]
    )


@pytest.mark.parametrize(
    "steamid", ["1 OR 1=1", "", "1.0", 1.0, True, None, 2**63, "١"]
)
def test_parse_player_id_rejects_invalid_integers(steamid):
    with pytest.raises(ValueError, match="integer"):
        players.parse_player_id(steamid)


def test_lists_are_sorted_across_id_ranges(spark):
    ids = [5, -70_000, 1 << 40, 5, 65_536, 65_535, -1, FIRST_STEAM_ID]
    df = create_df(
        spark, "key int, id bigint", [(2, None), *((1, i) for i in (*ids, None))]
    )
    assert_rows_equal(
        frames.collect_sorted_lists(df, "key", "id", "ids"), [(1, sorted(ids)), (2, [])]
    )


def test_paginated_members_match_full_member_lists(spark):
    rows = (
        [(FIRST_STEAM_ID + 999 * i, 1) for i in range(999)] * 2
        + [(1, 2)] * 120
        + [(1, None)]
    )
    members_df = create_df(spark, "steamid bigint, groupid bigint", rows)
    expected = [
        (group, offset // 50, member_ids[offset : offset + 50])
        for group, member_ids, size in groups.collect_group_members(
            members_df
        ).collect()
        for offset in range(0, size, 50)
    ]
    assert_rows_equal(groups.paginate_group_members(members_df, 50), expected)


def test_filter_by_value_applies_bounds(spark):
    df = create_df(spark, "x int", [(1,), (2,), (3,), (None,)])
    assert_rows_equal(frames.filter_by_value(df, "x", high=2), [(1,)])
    assert_rows_equal(frames.filter_by_value(df, "x", low=2), [(3,)])
    assert_rows_equal(
        frames.filter_by_value(df, "x", 2, 3, inclusive=True), [(2,), (3,)]
    )


def test_incomplete_rows_are_dropped(spark):
    df = create_df(
        spark, "a double, b string", [(1.0, "x"), (float("nan"), "x"), (1.0, None)]
    )
    assert_rows_equal(frames.drop_incomplete(df), [(1.0, "x")])


def test_strip_column_spaces_removes_only_spaces_and_rejects_collisions(spark):
    df = create_df(spark, "`Free to Play` int, `A & B` int", [])
    assert frames.strip_column_spaces(df).columns == ["FreetoPlay", "A&B"]
    with pytest.raises(ValueError, match="ab"):
        frames.strip_column_spaces(df.toDF("a b", "ab"))
