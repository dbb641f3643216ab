"""Jobs that build the eight result tables and look up players in them."""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfworth import schemas
from shelfworth.jobs import Report
from shelfworth.jobs.convert import REJECTS
from shelfworth.operators import audits, groups, players, summaries
from shelfworth.operators.catalog import get_game_prices
from shelfworth.operators.genres import discover_genre_columns, player_games_and_genres
from shelfworth.schemas import SourceTableSchema
from shelfworth.sources.exports import get_export_rejects
from shelfworth.sources.files import write_parquet
from shelfworth.sources.lines import read_lines
from shelfworth.sources.scratch import materialize
from shelfworth.sources.tables import (
    ResultStore,
    is_parquet,
    read_table,
    read_result,
    read_source,
)


def _read_input(
    spark: SparkSession,
    path: str,
    table: SourceTableSchema,
    output: str,
    sql_quoted: bool,
) -> DataFrame:
    """Read a source table, writing malformed legacy export lines to ``<output>/rejects``."""
    if sql_quoted and not is_parquet(spark, path):
        rejected_df = get_export_rejects(read_lines(spark, path, table))
        write_parquet(rejected_df, posixpath.join(output, REJECTS, table.dump_name))
    return read_source(spark, path, table, sql_quoted)


def value_libraries(
    spark: SparkSession,
    games: str,
    apps: str,
    *,
    output: str = "results",
    sql_quoted: bool = False,
    many_files: bool = False,
) -> Report:
    """Value each library at catalog prices; write PlayerNetWorth and PlayerNetWorthSum."""
    read_input = partial(_read_input, spark, output=output, sql_quoted=sql_quoted)
    games_df = read_input(games, schemas.GAMES)
    apps_df = read_input(apps, schemas.APPS)
    net_worth_df = materialize(players.player_net_worth(games_df, apps_df))
    results = ResultStore(spark, output, cap_files=not many_files)
    summary_df = summaries.summarize_percentiles(net_worth_df)
    results.write_all(
        {schemas.NET_WORTH: net_worth_df, schemas.NET_WORTH_SUMMARY: summary_df}
    )
    return {
        "Inputs": audits.count_table_rows({"games": games_df, "apps": apps_df}),
        "Prices": summaries.summarize_prices(get_game_prices(apps_df)),
        "Libraries": results.read(schemas.NET_WORTH_SUMMARY),
    }


def value_export(
    spark: SparkSession, export: str, apps: str, *, output: str = "results"
) -> Report:
    """Aggregate games, net worth and play time from a legacy Games export; write ExportNetWorth."""
    games_df = _read_input(spark, export, schemas.GAMES, output, sql_quoted=True)
    totals_df = players.compute_library_totals(
        games_df, read_source(spark, apps, schemas.APPS)
    )
    results = ResultStore(spark, output)
    results.write(schemas.EXPORT_NET_WORTH, totals_df)
    return {
        "Libraries": summaries.summarize_percentiles(
            results.read(schemas.EXPORT_NET_WORTH)
        )
    }


def build_accounts(
    spark: SparkSession,
    games: str,
    apps: str,
    profiles: str,
    genres: str,
    *,
    output: str = "results",
    once_per_game: bool = False,
    all_genres: bool = False,
    sql_quoted: bool = False,
    many_files: bool = False,
) -> Report:
    """Aggregate games per player; write PlayerAccountData and PlayerGamesAndGenres."""
    read_input = partial(_read_input, spark, output=output, sql_quoted=sql_quoted)
    games_df = read_input(games, schemas.GAMES)
    apps_df = read_input(apps, schemas.APPS)
    profiles_df = read_input(profiles, schemas.PROFILES)
    genres_df = read_input(genres, schemas.GENRES)
    if not is_parquet(spark, games):
        # Materialize so the text input is parsed only once for the two aggregations below.
        games_df = materialize(games_df.select("steamid", "appid", "playtime_forever"))
    totals_df = players.compute_player_totals(
        games_df, apps_df, None if once_per_game else genres_df
    )
    genre_columns = schemas.GENRE_COLUMNS
    if all_genres:
        genre_columns = discover_genre_columns(games_df, apps_df, genres_df)
    libraries_df = player_games_and_genres(
        games_df, apps_df, genres_df, genre_columns, once_per_game
    )
    ResultStore(spark, output, cap_files=not many_files).write_all(
        {
            schemas.ACCOUNTS: players.player_accounts(profiles_df, totals_df),
            schemas.GAMES_AND_GENRES: libraries_df,
        }
    )
    inputs = {
        "games": games_df,
        "apps": apps_df,
        "profiles": profiles_df,
        "genres": genres_df,
    }
    return {"Inputs": audits.run_load_checks(inputs)}


def build_groups(
    spark: SparkSession,
    accounts: str,
    memberships: str,
    *,
    output: str = "results",
    sql_quoted: bool = False,
    many_files: bool = False,
) -> Report:
    """Aggregate stored accounts by group; write the group, user and two membership list tables."""
    accounts_df = materialize(read_result(spark, accounts, schemas.ACCOUNTS))
    memberships_df = _read_input(
        spark, memberships, schemas.MEMBERSHIPS, output, sql_quoted
    )
    memberships_df = materialize(memberships_df.select("steamid", "groupid"))
    members_df = groups.join_member_accounts(memberships_df, accounts_df)
    results = ResultStore(spark, output, cap_files=not many_files)
    results.write_all(
        {
            schemas.GROUP_STATISTICS: groups.group_statistics(
                memberships_df, accounts_df
            ),
            schemas.USERS: groups.player_group_counts(memberships_df, accounts_df),
            schemas.GROUP_MEMBERS: groups.collect_group_members(members_df),
            schemas.PLAYER_GROUPS: groups.collect_player_groups(members_df),
        }
    )
    group_stats_df = results.read(schemas.GROUP_STATISTICS)
    return {
        "Inputs": audits.count_table_rows(
            {"accounts": accounts_df, "memberships": memberships_df}
        ),
        "Leading groups": groups.top_groups(group_stats_df).orderBy(
            "board", "position"
        ),
        "Groups": summaries.summarize_basic(group_stats_df, groups.LEADERBOARD_METRICS),
    }


def find_player(spark: SparkSession, table: str, steamid: int | str) -> Report:
    """Look up a player's rows in any CSV or Parquet table with a steamid column."""
    player_id = players.parse_player_id(steamid)
    return {
        f"Player {player_id}": players.lookup_player(
            read_table(spark, table), player_id
        )
    }
