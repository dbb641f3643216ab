"""Streaming jobs that maintain tables derived from ownership rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworth.functions.money import from_cents
from shelfworth.joins import join_catalog
from shelfworth.operators.catalog import get_highest_prices
from shelfworth.operators.crawls import latest_ownership
from shelfworth.schemas import GAMES
from shelfworth.sources.versioned import MergeTable, SumTable
from shelfworth.streaming.base import StreamJob


class LatestOwnershipStreamJob(StreamJob):
    """Maintains the latest row and the occurrence count (``sightings``) per player and app."""

    name = "latest_ownership"

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self._table = MergeTable(
            spark,
            self.path("ownership"),
            f"{GAMES.ddl}, sightings bigint",
            lambda df: latest_ownership(df, aggregates=["sum(sightings) AS sightings"]),
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.commit(batch_df.selectExpr("*", "1L AS sightings"), batch_id)


class DailyCrawlStreamJob(StreamJob):
    """Aggregates rows, players, new players, unlisted rows and total value per crawl date.

    Late data can move a player's first-seen date earlier. Each player's crawl dates are also
    stored so that a batch can retract the new-player count from the later date.
    """

    name = "daily_crawl"

    def __init__(self, spark: SparkSession, store: str, apps: DataFrame):
        super().__init__(spark, store)
        self._prices = get_highest_prices(apps)
        self._visits = MergeTable(
            spark,
            self.path("visits"),
            "steamid bigint, crawl_date date",
            merge=DataFrame.distinct,
            bucket_by="steamid",
        )
        self._days = SumTable(
            spark,
            self.path("days"),
            "crawl_date date, ownership_rows bigint, players bigint, new_players bigint, "
            "unlisted_rows bigint, total_value decimal(38,2)",
            key="crawl_date",
        )

    def read(self) -> DataFrame:
        return self._days.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        visits_df = (
            join_catalog(
                batch_df.filter("dateretrieved IS NOT NULL"), self._prices, "left"
            )
            .groupBy("steamid", F.expr("CAST(dateretrieved AS DATE) AS crawl_date"))
            .agg(
                F.expr("count(*) AS ownership_rows"),
                F.expr("count_if(cents IS NULL) AS unlisted_rows"),
                from_cents(F.expr("coalesce(sum(cents), 0)")).alias("total_value"),
            )
            .persist()
        )
        try:
            history_df = self._visits.read(
                batch_id - 1, only=visits_df.select("steamid").distinct()
            )
            self._days.commit(_compute_daily_deltas(visits_df, history_df), batch_id)
            self._visits.commit(visits_df.select("steamid", "crawl_date"), batch_id)
        finally:
            visits_df.unpersist()


def _compute_daily_deltas(visits_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute daily metric deltas from a batch's visits and the same players' visit history."""
    key_cols = ["steamid", "crawl_date"]
    history_df = history_df.withColumn("known", F.lit(True))
    visit_deltas_df = visits_df.join(history_df, key_cols, "left").selectExpr(
        "*", "bigint(known IS NULL) AS players"
    )
    new_player_deltas_df = (
        visits_df.select(*key_cols)
        .unionByName(history_df, allowMissingColumns=True)
        .groupBy("steamid")
        .agg(
            F.expr("min(crawl_date) AS now"),
            F.expr("min(crawl_date) FILTER (WHERE known) AS before"),
        )
        .filter("NOT now <=> before")
        .selectExpr("stack(2, now, 1L, before, -1L) AS (crawl_date, new_players)")
        .filter("crawl_date IS NOT NULL")
    )
    return visit_deltas_df.unionByName(
        new_player_deltas_df, allowMissingColumns=True
    ).fillna(0, ["new_players"])
