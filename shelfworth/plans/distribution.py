"""Reports on net worth distribution and concentration.

``shelfworth.jobs.statistics.report_concentration`` computes the same results from stored accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.functions.money import cast_decimals_to_double
from shelfworth.operators import concentration, frames, groups, ranking, summaries
from shelfworth.plans import common
from shelfworth.sources.scratch import materialize
from shelfworth.sources.tables import Crawl


def group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics and quartiles for group size and mean and total net worth."""
    return summaries.summarize_basic(
        common.group_statistics(Crawl(spark, folder)), groups.LEADERBOARD_METRICS
    )


def account_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize account game counts, net worth and playtime, with percentiles up to p99.9."""
    accounts = common.accounts(Crawl(spark, folder))
    return summaries.summarize_percentiles(
        accounts, percentiles=summaries.TAIL_PERCENTILES
    )


def report_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics and percentiles for all account, group and user measures."""
    crawl = Crawl(spark, folder)
    accounts = materialize(common.accounts(crawl))
    return summaries.profile_measures(
        {
            "accounts": accounts,
            "complete_accounts": frames.drop_incomplete(accounts),
            "groups": groups.group_statistics(crawl.memberships, accounts),
            "users": groups.player_group_counts(crawl.memberships, accounts),
        }
    )


def quantile_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return account net worth at each of the concentration report's nine percentiles."""
    accounts = common.accounts(Crawl(spark, folder))
    breaks = ranking.quantile_breaks(accounts, "NetWorth", concentration.TAIL_FRACTIONS)
    return cast_decimals_to_double(breaks)


def interquartile_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts with net worth between the first and third quartiles, inclusive."""
    accounts = materialize(common.accounts(Crawl(spark, folder)))
    q1, q3 = ranking.compute_exact_quantiles(accounts, "NetWorth", [0.25, 0.75])
    return cast_decimals_to_double(
        frames.filter_by_value(accounts, "NetWorth", q1, q3, inclusive=True)
    )


def net_worth_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account count and total net worth."""
    return cast_decimals_to_double(
        concentration.compute_net_worth_totals(common.accounts(Crawl(spark, folder)))
    )


def bottom_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of accounts and net worth strictly below each of nine percentiles."""
    return cast_decimals_to_double(
        concentration.compute_bottom_shares(common.accounts(Crawl(spark, folder)))
    )


def top_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of accounts and net worth strictly above each of nine percentiles."""
    return cast_decimals_to_double(
        concentration.compute_top_shares(common.accounts(Crawl(spark, folder)))
    )


def net_worth_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return nine percentile thresholds and the share of net worth below and above each."""
    return cast_decimals_to_double(
        concentration.compute_tail_shares(common.accounts(Crawl(spark, folder)))
    )


def decile_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of accounts and net worth per decile, with overlapping boundaries."""
    return cast_decimals_to_double(
        concentration.decile_shares(common.accounts(Crawl(spark, folder)))
    )


def decile_shares_disjoint(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of accounts and net worth per non-overlapping decile."""
    accounts = common.accounts(Crawl(spark, folder))
    return cast_decimals_to_double(concentration.decile_shares_disjoint(accounts))


def player_worth_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's exact global rank by net worth."""
    net_worth = materialize(common.worth(Crawl(spark, folder)))
    return cast_decimals_to_double(concentration.rank_players_by_worth(net_worth))


def lorenz_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 100-point Lorenz curve and the Gini coefficient for player net worth."""
    return cast_decimals_to_double(
        concentration.lorenz_curve(common.worth(Crawl(spark, folder)))
    )
