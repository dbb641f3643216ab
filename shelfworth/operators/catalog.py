"""Catalog lookup tables for joining to ownership rows.

An app can have duplicate catalog rows and any number of genres. Aggregating to one row per app
before the join avoids fan-out of the ownership table, which is by far the largest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.functions.money import parse_price, to_cents


def get_game_prices(apps: DataFrame) -> DataFrame:
    """Return ``appid, Price`` for every catalog row. Unparseable prices become null."""
    return apps.select("appid", parse_price("price").alias("Price"))


def compute_app_values(apps: DataFrame, genres: DataFrame | None = None) -> DataFrame:
    """Compute each catalog app's game count (``weight``) and value (``cents``) per ownership row.

    An ownership row counts once per catalog row. If ``genres`` is given, both values are
    multiplied by the app's number of genre rows, and apps without any are dropped.
    """
    listings = apps.select("appid", to_cents(parse_price("price")).alias("cents"))
    if genres is None:
        return listings.groupBy("appid").agg(
            F.expr("count(*) AS weight"), F.expr("sum(cents) AS cents")
        )
    return (
        listings.unionByName(
            genres.selectExpr("appid", "1 AS genre"), allowMissingColumns=True
        )
        .groupBy("appid")
        .agg(
            F.expr("count_if(genre IS NULL) * count(genre) AS weight"),
            F.expr("sum(cents) * count(genre) AS cents"),
        )
        .filter("weight > 0")
    )


def get_highest_prices(apps: DataFrame) -> DataFrame:
    """Return each catalog app's highest price in ``cents``, or 0 if it has no price."""
    max_cents = F.max(to_cents(parse_price("price")))
    return apps.groupBy("appid").agg(F.coalesce(max_cents, F.lit(0)).alias("cents"))


def get_distinct_genres(genres: DataFrame) -> DataFrame:
    """Trim and deduplicate each app's genres, dropping null and empty values."""
    return (
        genres.selectExpr("appid", "trim(genre) AS genre")
        .filter("genre != ''")
        .distinct()
    )
