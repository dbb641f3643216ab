"""Derived tables shared across reports. Monetary columns remain exact decimals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfworth.operators import groups, players
from shelfworth.operators.frames import drop_incomplete
from shelfworth.sources.tables import Crawl


def worth(crawl: Crawl) -> DataFrame:
    """Return game count and net worth per player, counting each game once."""
    return players.player_net_worth(crawl.games, crawl.apps)


def accounts(crawl: Crawl) -> DataFrame:
    """Return game count, net worth and playtime per profile row, counting games once per genre."""
    totals = players.compute_player_totals(crawl.games, crawl.apps, crawl.genres)
    return players.player_accounts(crawl.profiles, totals)


def members(crawl: Crawl) -> DataFrame:
    """Join memberships to player accounts, returning one row per matching pair."""
    return groups.join_member_accounts(crawl.memberships, accounts(crawl))


def group_statistics(crawl: Crawl) -> DataFrame:
    """Return each group's member count and the means and sums of its member metrics."""
    totals = players.compute_player_totals(crawl.games, crawl.apps, crawl.genres)
    weighted_accounts = players.build_weighted_accounts(crawl.profiles, totals)
    return groups.group_statistics(
        crawl.memberships, weighted_accounts, repeats="repeats"
    )


def users(crawl: Crawl) -> DataFrame:
    """Return accounts and group counts for players with at least one membership."""
    return groups.player_group_counts(
        crawl.memberships, accounts(crawl), crawl.profiles
    )


def get_complete_users(crawl: Crawl) -> DataFrame:
    """Return user rows with no nulls, used as training data for the regressions."""
    return drop_incomplete(users(crawl))
