"""Streaming jobs that maintain the account and group tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.joins import skew_aware_join
from shelfworth.operators.groups import (
    GROUP_AGGREGATE_DDL,
    compute_member_contributions,
    tally_groups,
)
from shelfworth.operators.players import (
    parse_account_created_dates,
    compute_player_totals,
)
from shelfworth.schemas import ACCOUNTS, GROUP_STATISTICS
from shelfworth.sources.scratch import materialize
from shelfworth.sources.versioned import MergeTable, UpsertTable, SumTable
from shelfworth.streaming.base import StreamJob


def account_events(games: DataFrame, profiles: DataFrame) -> DataFrame:
    """Union ownership rows and profiles into one stream so that they share a checkpoint."""
    ownership_df = games.selectExpr(
        "steamid", "false AS is_profile", "appid", "playtime_forever"
    )
    parsed_profiles_df = parse_account_created_dates(profiles).selectExpr(
        "*", "true AS is_profile"
    )
    return ownership_df.unionByName(parsed_profiles_df, allowMissingColumns=True)


class AccountsStreamJob(StreamJob):
    """Maintains the account table from ``account_events``.

    Totals and profiles are stored separately on arrival, so either can be arbitrarily late.
    Each batch upserts accounts only for the players it contains, and reads only their buckets
    of the stored totals and profiles.
    """

    name = "live_accounts"

    def __init__(
        self, spark: SparkSession, store: str, apps: DataFrame, genres: DataFrame
    ):
        super().__init__(spark, store)
        self._apps, self._genres = apps, genres
        self._totals = SumTable(
            spark,
            self.path("totals"),
            "steamid bigint, NumberOfGamesOwned bigint, NetWorth decimal(18,2), "
            "TotalPlayTime bigint",
            key="steamid",
            bucketed=True,
        )
        self._profiles = MergeTable(
            spark,
            self.path("profiles"),
            "steamid bigint, timecreated date",
            merge=lambda df: df,
            bucket_by="steamid",
        )
        self._accounts = UpsertTable(
            spark, self.path(ACCOUNTS.name), ACCOUNTS.ddl, "steamid"
        )

    def read(self) -> DataFrame:
        return self._accounts.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = compute_player_totals(
            batch_df.filter("NOT is_profile"), self._apps, self._genres
        )
        self._totals.commit(batch_totals_df, batch_id)
        self._profiles.commit(batch_df.filter("is_profile"), batch_id)

        keys_df = batch_df.select("steamid").distinct()
        profiles_df = self._profiles.read(only=keys_df)
        self._accounts.commit(
            skew_aware_join(profiles_df, self._totals.read(only=keys_df), "steamid"),
            batch_id,
        )


class GroupStatisticsStreamJob(StreamJob):
    """Maintains group statistics by joining a membership stream to a static account table."""

    name = "live_groups"

    def __init__(self, spark: SparkSession, store: str, accounts: DataFrame):
        super().__init__(spark, store)
        self._contributions = materialize(compute_member_contributions(accounts))
        path = self.path(GROUP_STATISTICS.name)
        self._tallies = MergeTable(spark, path, GROUP_AGGREGATE_DDL, tally_groups)

    def read(self) -> DataFrame:
        return self._tallies.read().select(*GROUP_STATISTICS.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tallies.commit(
            skew_aware_join(batch_df, self._contributions, "steamid"), batch_id
        )
