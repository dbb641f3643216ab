"""Query plans for group statistics derived from member accounts.

``shelfworth.jobs.valuation.build_groups`` builds and writes these tables from stored accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.functions.money import cast_decimals_to_double
from shelfworth.jobs.statistics import compute_stored_list_statistics
from shelfworth.operators import groups
from shelfworth.operators.genres import player_games_and_genres
from shelfworth.plans import common
from shelfworth.schemas import GAMES_AND_GENRES, GROUP_MEMBERS, PLAYER_GROUPS
from shelfworth.sources.scratch import materialize, scratch_folder
from shelfworth.sources.tables import Crawl, ResultStore


def member_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Join each membership to its account's game count, playtime and net worth."""
    return cast_decimals_to_double(common.members(Crawl(spark, folder)))


def group_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each group's size and the mean and sum of member net worth, games and playtime."""
    return cast_decimals_to_double(common.group_statistics(Crawl(spark, folder)))


def player_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account with its group count, used as input to the regressions."""
    return cast_decimals_to_double(common.users(Crawl(spark, folder)))


def group_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full member list for each group."""
    return groups.collect_group_members(common.members(Crawl(spark, folder)))


def group_member_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate member lists at 1,000 members per page, for groups too large for a single row."""
    return groups.paginate_group_members(common.members(Crawl(spark, folder)))


def player_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full group list for each player with an account."""
    return groups.collect_player_groups(common.members(Crawl(spark, folder)))


def stored_player_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return player group lists after a Parquet round trip, as downstream jobs read them."""
    store = ResultStore(spark, scratch_folder(spark), cap_files=False)
    store.write(PLAYER_GROUPS, player_groups(spark, folder))
    return store.read(PLAYER_GROUPS)


def top_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 30 groups by each of size, mean member net worth and total net worth."""
    return cast_decimals_to_double(
        groups.top_groups(common.group_statistics(Crawl(spark, folder)))
    )


def group_top_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return each group's top three members by net worth, with their shares of the group total."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        groups.get_top_members_per_group(crawl.memberships, common.worth(crawl))
    )


def array_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize array lengths and distinct ID counts for the three stored Parquet tables."""
    crawl = Crawl(spark, folder)
    members = materialize(common.members(crawl).select("steamid", "groupid"))
    store = ResultStore(spark, scratch_folder(spark), cap_files=False)
    store.write_all(
        {
            GAMES_AND_GENRES: player_games_and_genres(
                crawl.games, crawl.apps, crawl.genres
            ),
            GROUP_MEMBERS: groups.collect_group_members(members),
            PLAYER_GROUPS: groups.collect_player_groups(members),
        }
    )
    return compute_stored_list_statistics(store)
