"""Data quality checks: row counts, join loss, duplicate keys and their impact on net worth."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.functions.money import from_cents
from shelfworth.joins import join_catalog
from shelfworth.operators.catalog import compute_app_values, get_highest_prices
from shelfworth.operators.frames import union_with_labels
from shelfworth.operators.players import deduplicate_holdings

_NO_CREATION_DATE = "timecreated IS NULL OR CAST(timecreated AS STRING) = 'NULL'"


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, row_count`` for each table."""
    counts = {
        name: table.selectExpr("count(*) AS row_count")
        for name, table in tables.items()
    }
    return union_with_labels("table_name", counts)


def missing_creation_dates(profiles: DataFrame) -> DataFrame:
    """Count all profile rows and those whose creation date is null or the string ``NULL``."""
    return profiles.selectExpr(
        "count(*) AS players", f"count_if({_NO_CREATION_DATE}) AS missing"
    )


def run_load_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows and, if it has ``timecreated``, its missing creation dates."""
    checks = {}
    for name, table in tables.items():
        missing_sql = (
            f"count_if({_NO_CREATION_DATE})"
            if "timecreated" in table.columns
            else "NULL"
        )
        checks[name] = table.selectExpr(
            "count(*) AS row_count",
            f"CAST({missing_sql} AS BIGINT) AS missing_creation_dates",
        )
    return union_with_labels("input_table", checks)


def count_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return the number of rows for each value of a column as ``key, count``."""
    return df.groupBy(F.col(key).alias("key")).count()


def audit_join_loss(left_counts: DataFrame, right_counts: DataFrame) -> DataFrame:
    """Return a one-row summary of the left-side rows and keys an inner join would drop.

    Both inputs come from ``count_rows_by_key``.
    """
    match_counts = right_counts.selectExpr("key", "count AS matches")
    return left_counts.join(match_counts, "key", "left").selectExpr(
        "coalesce(sum(count), 0) AS total_rows",
        "coalesce(sum(count) FILTER (WHERE matches IS NULL), 0) AS lost_rows",
        "count(key) FILTER (WHERE matches IS NULL) AS lost_keys",
    )


def audit_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicate rows and conflicting keys. Nulls compare as equal."""
    return (
        df.groupBy(*df.columns)
        .agg(F.expr("count(*) AS repeats"))
        .groupBy(*key_columns)
        .agg(F.expr("sum(repeats) AS repeats"), F.expr("count(*) AS variants"))
        .selectExpr(
            "coalesce(sum(repeats), 0) AS total_rows",
            "coalesce(sum(variants), 0) AS distinct_rows",
            "count(*) AS distinct_keys",
            "count_if(variants > 1) AS conflicting_keys",
            "coalesce(max(repeats), 0) AS max_rows_per_key",
        )
    )


def reconcile_net_worth(
    games: DataFrame, apps: DataFrame, genres: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Reconcile the value of distinct holdings with the accounts total, one effect per step.

    Each row has the ``total_worth`` after applying its effect and the resulting ``change``.
    Step 3 matches the net worth table's total, and the last step matches the accounts total.
    """
    prices = (
        get_highest_prices(apps)
        .join(compute_app_values(apps).selectExpr("appid", "cents AS listed"), "appid")
        .join(
            compute_app_values(apps, genres).selectExpr("appid", "cents AS by_genre"),
            "appid",
            "left",
        )
    )
    holding_cents_sql = {
        "distinct holdings": "cents",
        "repeated ownership rows": "sightings * cents",
        "repeated catalog rows": "sightings * listed",
        "apps without a genre": "sightings * nvl2(by_genre, listed, 0)",
        "one count per genre": "sightings * by_genre",
    }
    worth_by_step = F.array(
        *(from_cents(F.expr(f"sum({cents})")) for cents in holding_cents_sql.values())
    )
    players = (
        join_catalog(deduplicate_holdings(games), prices)
        .groupBy("steamid")
        .agg(worth_by_step.alias("worths"))
        .join(
            profiles.groupBy("steamid").agg(F.expr("count(*) AS profiles")),
            "steamid",
            "left",
        )
    )
    player_worth_sql = {
        **{effect: f"worths[{i}]" for i, effect in enumerate(holding_cents_sql)},
        "players without a profile": "nvl2(profiles, element_at(worths, -1), 0)",
        "repeated profiles": "profiles * element_at(worths, -1)",
    }
    totals_sql = ", ".join(
        f"coalesce(sum({worth}), 0)" for worth in player_worth_sql.values()
    )
    return (
        players.selectExpr(f"array({totals_sql}) AS totals")
        .select(
            "totals", F.posexplode(F.lit(list(player_worth_sql))).alias("i", "effect")
        )
        .selectExpr(
            "i + 1 AS step",
            "effect",
            "totals[i] AS total_worth",
            "totals[i] - get(totals, i - 1) AS change",
        )
    )
