"""Account metrics aggregated by group membership.

A membership row counts once for every account row of its player. Members without an account are
therefore excluded, duplicates on either side are counted, and a player counts fully in each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.functions.money import money_mean, safe_ratio
from shelfworth.joins import skew_aware_join
from shelfworth.operators.frames import collect_repeated_list, collect_sorted_lists
from shelfworth.operators.ranking import with_running_totals, get_top_k
from shelfworth.schemas import GROUP_STATISTICS
from shelfworth.sources.scratch import materialize

LEADERBOARD_METRICS = ("NumberOfMembers", "AverageMemberNetWorth", "NetWorthOfGroup")

# Group statistics schema plus the two counts needed to update the means incrementally.
GROUP_AGGREGATE_DDL = (
    f"{GROUP_STATISTICS.ddl}, valued_members bigint, timed_members bigint"
)


def join_member_accounts(memberships: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each membership to the game count, play time and net worth of each matching account."""
    account_metrics = accounts.select(
        "steamid", "NumberOfGamesOwned", "TotalPlayTime", "NetWorth"
    )
    return skew_aware_join(
        memberships.select("steamid", "groupid"), account_metrics, "steamid"
    )


def compute_member_contributions(accounts: DataFrame, repeats: str = "1") -> DataFrame:
    """Compute each player's contribution to group totals for a single membership.

    Each account row is weighted by the SQL expression ``repeats``, which may be a column name.
    """
    return accounts.groupBy("steamid").agg(
        F.expr(f"sum({repeats}) AS NumberOfMembers"),
        F.expr(f"sum(NetWorth * {repeats}) AS NetWorthOfGroup"),
        F.expr(f"sum(NumberOfGamesOwned * {repeats}) AS TotalNumberOfGames"),
        F.expr(f"sum(TotalPlayTime * {repeats}) AS TotalPlayTime"),
        F.expr(f"sum(nvl2(NetWorth, {repeats}, 0)) AS valued_members"),
        F.expr(f"sum(nvl2(TotalPlayTime, {repeats}, 0)) AS timed_members"),
    )


def tally_groups(contributions: DataFrame) -> DataFrame:
    """Aggregate member contributions, or merge existing aggregates, by ``groupid``."""
    mean_worth = money_mean(F.sum("NetWorthOfGroup"), F.sum("valued_members"))
    return contributions.groupBy("groupid").agg(
        F.expr("sum(NumberOfMembers) AS NumberOfMembers"),
        mean_worth.alias("AverageMemberNetWorth"),
        F.expr("sum(NetWorthOfGroup) AS NetWorthOfGroup"),
        F.expr(
            "sum(TotalNumberOfGames) / sum(NumberOfMembers) AS AverageNumberOfGames"
        ),
        F.expr("sum(TotalNumberOfGames) AS TotalNumberOfGames"),
        F.expr(
            "try_divide(sum(TotalPlayTime), sum(timed_members)) AS AverageTotalPlayTime"
        ),
        F.expr("sum(TotalPlayTime) AS TotalPlayTime"),
        F.expr("sum(valued_members) AS valued_members"),
        F.expr("sum(timed_members) AS timed_members"),
    )


def group_statistics(
    memberships: DataFrame, accounts: DataFrame, repeats: str = "1"
) -> DataFrame:
    """Compute each group's size and its members' mean and total net worth, games and play time."""
    contributions = skew_aware_join(
        memberships, compute_member_contributions(accounts, repeats), "steamid"
    )
    return tally_groups(contributions).select(*GROUP_STATISTICS.columns)


def player_group_counts(
    memberships: DataFrame, accounts: DataFrame, profiles: DataFrame | None = None
) -> DataFrame:
    """Build the user table by adding ``NumberOfGroups`` to accounts that have memberships.

    Both sides are pre-aggregated, so duplicates multiply the counts without causing join fan-out.
    Reads ``accounts`` twice unless its source ``profiles`` is provided to be counted instead.
    """
    membership_counts = memberships.groupBy("steamid").agg(
        F.expr("count(groupid) AS groups")
    )
    account_rows = accounts if profiles is None else profiles
    account_counts = account_rows.groupBy("steamid").agg(F.expr("count(*) AS accounts"))
    group_counts = membership_counts.join(account_counts, "steamid").selectExpr(
        "steamid", "groups * accounts AS NumberOfGroups"
    )
    return skew_aware_join(accounts, group_counts, "steamid").select(
        "steamid", "NumberOfGroups", "NumberOfGamesOwned", "TotalPlayTime", "NetWorth"
    )


def collect_group_members(members: DataFrame) -> DataFrame:
    """Collect each group's ascending ``Members`` list and its length.

    ``members`` is the output of ``join_member_accounts``. A Spark row holds about 250 million
    ids. Use ``paginate_group_members`` for larger groups.
    """
    member_lists = collect_sorted_lists(members, "groupid", "steamid", "Members")
    return member_lists.selectExpr(
        "*", "CAST(size(Members) AS BIGINT) AS NumberOfMembers"
    )


def paginate_group_members(members: DataFrame, page_size: int = 1_000) -> DataFrame:
    """Return the ``collect_group_members`` lists in zero-indexed pages of ``page_size``.

    Member offsets are computed by id range, so row and task sizes do not grow with group size.
    """
    member_counts = materialize(
        members.groupBy(F.struct("groupid").alias("group"), "steamid")
        .agg(F.expr("count(*) AS copies"))
        .withColumn("ids", F.shiftright("steamid", 16))
    )
    size_sql = f"{page_size:d}L"
    pages_sql = f"sequence(before DIV {size_sql}, (before + copies - 1) DIV {size_sql})"
    page_copies_sql = f"int(least(before + copies, (page + 1) * {size_sql}) - greatest(before, page * {size_sql}))"
    return (
        with_running_totals(member_counts, "group", "ids", ["steamid"], F.col("copies"))
        .selectExpr("*", f"explode({pages_sql}) AS page")
        .groupBy(F.expr("group.groupid AS groupid"), "page")
        .agg(collect_repeated_list("steamid", page_copies_sql).alias("Members"))
    )


def collect_player_groups(members: DataFrame) -> DataFrame:
    """Collect each player's ascending ``groups`` list and its length.

    ``members`` is the output of ``join_member_accounts``.
    """
    group_lists = collect_sorted_lists(members, "steamid", "groupid", "groups")
    return group_lists.selectExpr("*", "CAST(size(groups) AS BIGINT) AS NumberOfGroups")


def top_groups(
    statistics: DataFrame, metrics: Sequence[str] = LEADERBOARD_METRICS, k: int = 30
) -> DataFrame:
    """Return the top ``k`` groups by each column in ``metrics``. Ties go to the smaller id."""
    stack_args = ", ".join(
        f"'{metric}', CAST({metric} AS DOUBLE)" for metric in metrics
    )
    unpivoted = statistics.selectExpr(
        "groupid", *metrics, f"stack({len(metrics)}, {stack_args}) AS (board, score)"
    )
    ranked = get_top_k(unpivoted, ["board"], [F.desc_nulls_last("score"), "groupid"], k)
    return ranked.select("board", "position", "groupid", *metrics)


def get_top_members_per_group(
    memberships: DataFrame, worth: DataFrame, k: int = 3
) -> DataFrame:
    """Return each group's top ``k`` distinct members by net worth and their share of its total."""
    distinct_memberships = (
        memberships.filter("groupid IS NOT NULL")
        .select("groupid", "steamid")
        .distinct()
    )
    non_null_worth = worth.filter("NetWorth IS NOT NULL").select("steamid", "NetWorth")
    members = materialize(
        skew_aware_join(distinct_memberships, non_null_worth, "steamid")
    )
    totals = members.groupBy("groupid").agg(F.expr("sum(NetWorth) AS total"))
    worth_share = safe_ratio(F.col("NetWorth"), F.col("total")).alias("worth_share")
    return (
        get_top_k(members, ["groupid"], [F.desc("NetWorth"), "steamid"], k)
        .join(totals, "groupid")
        .select("groupid", "position", "steamid", "NetWorth", worth_share)
    )
