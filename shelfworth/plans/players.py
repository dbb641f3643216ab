"""Query plans for player libraries and net worth.

``value_libraries``, ``build_accounts`` and ``find_player`` in ``shelfworth.jobs.valuation`` write
and query these tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.functions.money import cast_decimals_to_double
from shelfworth.operators import frames, players, summaries
from shelfworth.plans import common
from shelfworth.schemas import ACCOUNTS, NET_WORTH
from shelfworth.sources.scratch import scratch_folder
from shelfworth.sources.tables import Crawl, ResultStore, read_table


def priced_games(spark: SparkSession, folder: str) -> DataFrame:
    """Join ownership rows to catalog prices, dropping apps that are not in the catalog."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(players.join_game_prices(crawl.games, crawl.apps))


def games_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Join priced ownership rows to genres, producing one row per matching genre row."""
    return players.join_game_genres(
        priced_games(spark, folder), Crawl(spark, folder).genres
    )


def player_net_worth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's game count and library value at catalog prices."""
    return cast_decimals_to_double(common.worth(Crawl(spark, folder)))


def player_net_worth_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the distribution of library size and net worth across players."""
    return summaries.summarize_percentiles(common.worth(Crawl(spark, folder)))


def player_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's game count, net worth and playtime.

    Each game is counted once per genre, as in the account table.
    """
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        players.compute_player_totals(crawl.games, crawl.apps, crawl.genres)
    )


def account_created_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the creation date of each profile row, returning null if it is missing or invalid."""
    return players.parse_account_created_dates(Crawl(spark, folder).profiles)


def player_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the account table with creation date, game count, net worth and playtime.

    Each game is counted once per genre.
    """
    return cast_decimals_to_double(common.accounts(Crawl(spark, folder)))


def player_accounts_once_per_game(spark: SparkSession, folder: str) -> DataFrame:
    """Build the account table, counting each game once regardless of its genres."""
    crawl = Crawl(spark, folder)
    totals = players.compute_player_totals(crawl.games, crawl.apps)
    return cast_decimals_to_double(players.player_accounts(crawl.profiles, totals))


def complete_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts with no nulls in any column."""
    return frames.drop_incomplete(player_accounts(spark, folder))


def stored_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts after a round trip through CSV with headers, as downstream jobs read them."""
    store = ResultStore(spark, scratch_folder(spark))
    store.write(ACCOUNTS, common.accounts(Crawl(spark, folder)))
    return cast_decimals_to_double(store.read(ACCOUNTS))


def lookup_player(
    spark: SparkSession, folder: str, steamid: int | str | None = None
) -> DataFrame:
    """Look up a player in the stored net worth table, defaulting to the lowest ID in ``games``."""
    crawl = Crawl(spark, folder)
    store = ResultStore(spark, scratch_folder(spark), cap_files=False)
    if steamid is None:
        (steamid,) = crawl.games.selectExpr("coalesce(min(steamid), 0)").first()
    store.write(NET_WORTH, common.worth(crawl))
    return cast_decimals_to_double(
        players.lookup_player(read_table(spark, store.path(NET_WORTH)), steamid)
    )


def unplayed_library_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's unplayed game count, unplayed value and cost per hour played."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        players.compute_unplayed_library_value(crawl.games, crawl.apps)
    )
