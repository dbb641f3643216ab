"""Merge and compare crawls taken at different times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfworth.functions.money import from_cents
from shelfworth.joins import join_catalog, skew_aware_join, split_by_keys
from shelfworth.operators.catalog import compute_app_values, get_highest_prices
from shelfworth.operators.players import player_net_worth

OBSERVATION_DDL = "steamid bigint, dateretrieved timestamp_ntz, personaname string, loccountrycode string"
HISTORY_DDL = (
    "steamid bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, personaname string, "
    "loccountrycode string"
)


def latest_ownership(
    rows: DataFrame, tie_breaks: Sequence[str] = (), aggregates: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently retrieved record for each player and app.

    Ties are broken by the highest ``tie_breaks`` values, then by playtime; nulls sort lowest.
    ``aggregates`` are aliased SQL aggregates computed over all rows for the key.
    """
    sort_key = F.struct(
        "dateretrieved", *tie_breaks, "playtime_forever", "playtime_2weeks"
    )
    latest_records = (
        rows.filter("appid IS NOT NULL")
        .groupBy("steamid", "appid")
        .agg(F.max(sort_key).alias("winner"), *map(F.expr, aggregates))
    )
    fields = ("playtime_2weeks", "playtime_forever", "dateretrieved", *tie_breaks)
    return latest_records.selectExpr(
        "steamid",
        "appid",
        *(f"winner.{name} AS {name}" for name in fields),
        *latest_records.columns[3:],
    )


def profile_observations(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles by player and non-null retrieval time.

    Conflicts resolve to the greatest (name, country) pair.
    """
    return (
        profiles.filter("dateretrieved IS NOT NULL")
        .groupBy("steamid", "dateretrieved")
        .agg(F.expr("max(struct(personaname, loccountrycode)) AS seen"))
        .select("steamid", "dateretrieved", "seen.*")
    )


def build_profile_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of player name and country from ``profile_observations``.

    ``valid_to`` is the start of the next interval, or null for the current one. Intervals are
    first computed per player and day. Only a day's first and last intervals can span days, so only
    those enter the per-player window, which limits skew from frequently observed players.
    """
    day_window = Window.partitionBy("steamid", "day").orderBy("valid_from")
    intervals = (
        observations.selectExpr(
            "steamid",
            "CAST(dateretrieved AS DATE) AS day",
            "dateretrieved AS valid_from",
            "struct(personaname, loccountrycode) AS seen",
        )
        .withColumn("before", F.lag("seen").over(day_window))
        .filter("NOT before <=> seen")
        .withColumn("valid_to", F.lead("valid_from").over(day_window))
    )
    is_day_boundary = F.expr("before IS NULL OR valid_to IS NULL")

    player_window = Window.partitionBy("steamid").orderBy("valid_from")
    merged = (
        intervals.filter(is_day_boundary)
        .withColumns(
            {
                "before": F.coalesce("before", F.lag("seen").over(player_window)),
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(player_window)
                ),
            }
        )
        .withColumn(
            "stretch", F.expr("count_if(NOT before <=> seen)").over(player_window)
        )
        .groupBy("steamid", "stretch", "seen")
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max_by(valid_to, valid_from) AS valid_to"),
        )
    )
    columns = ("steamid", "valid_from", "valid_to", "seen.*")
    return (
        intervals.filter(~is_day_boundary)
        .select(*columns)
        .unionByName(merged.select(*columns))
    )


def revalue_affected_players(
    games: DataFrame, old_apps: DataFrame, new_apps: DataFrame
) -> DataFrame:
    """Recompute ``player_net_worth`` with ``new_apps`` for owners of new or changed apps."""
    changed_apps = (
        compute_app_values(new_apps)
        .subtract(compute_app_values(old_apps))
        .select("appid")
    )
    affected_players = (
        join_catalog(games, changed_apps, "left_semi").select("steamid").distinct()
    )
    return player_net_worth(games, new_apps).join(
        affected_players, "steamid", "left_semi"
    )


def compute_worth_changes(old_worth: DataFrame, new_worth: DataFrame) -> DataFrame:
    """Return revalued players whose net worth changed. ``worth_change`` treats null as 0."""
    return (
        new_worth.selectExpr("steamid", "NetWorth AS new_worth")
        .join(
            old_worth.selectExpr("steamid", "NetWorth AS old_worth"), "steamid", "left"
        )
        .filter("NOT old_worth <=> new_worth")
        .selectExpr(
            "steamid",
            "old_worth",
            "new_worth",
            "coalesce(new_worth, 0) - coalesce(old_worth, 0) AS worth_change",
        )
    )


def compute_spending_between_crawls(
    old_crawl: DataFrame, new_crawl: DataFrame, apps: DataFrame
) -> DataFrame:
    """Count added, removed and retained apps per recrawled player, and sum the added apps' prices.

    A later crawl usually covers few players, so the rest are filtered out first. Reads
    ``new_crawl`` twice.
    """
    columns = ("steamid", "appid", "dateretrieved")
    old_crawl = skew_aware_join(
        old_crawl, new_crawl.select("steamid").distinct(), "steamid", "left_semi"
    )
    holdings = (
        old_crawl.selectExpr(*columns, "false AS is_later")
        .unionByName(new_crawl.selectExpr(*columns, "true AS is_later"))
        .filter("appid IS NOT NULL")
        .groupBy("steamid", "appid")
        .agg(
            F.expr("bool_and(is_later) AS added"),
            F.expr("bool_and(NOT is_later) AS removed"),
            F.expr("max(dateretrieved) FILTER (WHERE NOT is_later) AS seen_earlier"),
            F.expr("max(dateretrieved) FILTER (WHERE is_later) AS seen_later"),
        )
    )
    return (
        join_catalog(holdings, get_highest_prices(apps), "left")
        .groupBy("steamid")
        .agg(
            F.expr("count_if(added) AS added_apps"),
            F.expr("count_if(removed) AS removed_apps"),
            F.expr("count_if(NOT added AND NOT removed) AS kept_apps"),
            from_cents(F.expr("coalesce(sum(cents) FILTER (WHERE added), 0)")).alias(
                "spend"
            ),
            F.expr("max(seen_later) > max(seen_earlier) AS revisited"),
        )
        .filter("revisited")
        .drop("revisited")
    )


def drop_stale_changes(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop changes for players whose existing rows were retrieved later. Nulls sort earliest."""
    matched, _ = split_by_keys(existing, changes, ["steamid"])
    new_timestamps, old_timestamps = (
        df.groupBy("steamid").agg(F.max("dateretrieved").alias(name))
        for name, df in (("new", changes), ("old", matched))
    )
    stale_players = new_timestamps.join(old_timestamps, "steamid").filter(
        "coalesce(old > new, old IS NOT NULL)"
    )
    return skew_aware_join(changes, stale_players, "steamid", "left_anti")


def compare_group_statistics(old_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Return each group's old and new member count, net worth and playtime side by side."""
    combined = old_stats.withColumn("side", F.lit("old")).unionByName(
        new_stats.withColumn("side", F.lit("new"))
    )
    measures = dict(
        members="NumberOfMembers", worth="NetWorthOfGroup", playtime="TotalPlayTime"
    )
    aggregates = (
        F.expr(f"max({column}) FILTER (WHERE side = '{side}') AS {side}_{name}")
        for name, column in measures.items()
        for side in ("old", "new")
    )
    return (
        combined.groupBy("groupid")
        .agg(*aggregates)
        .fillna(0, ["old_members", "new_members"])
    )
