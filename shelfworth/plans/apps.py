"""Reports on catalog prices and on ownership by app and studio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.functions.money import cast_decimals_to_double
from shelfworth.operators import apps, catalog, summaries
from shelfworth.schemas import ACHIEVEMENTS, DEVELOPERS, PUBLISHERS
from shelfworth.sources.tables import Crawl


def game_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numeric price of each catalog row, or null if it cannot be parsed."""
    return cast_decimals_to_double(catalog.get_game_prices(Crawl(spark, folder).apps))


def price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the catalog price distribution and count missing or unparseable prices."""
    return summaries.summarize_prices(
        catalog.get_game_prices(Crawl(spark, folder).apps)
    )


def app_ownership_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute owner counts, playtime and mean owner net worth for each catalog app."""
    crawl = Crawl(spark, folder)
    return apps.compute_app_ownership_stats(crawl.games, crawl.apps)


def approx_app_playtime(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate playtime percentiles for each app that has been played."""
    return apps.estimate_playtime_percentiles(Crawl(spark, folder).games)


def library_value_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of library value and owner counts by country, app type and multiplayer flag."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        apps.library_value_cube(crawl.games, crawl.apps, crawl.profiles)
    )


def studio_value_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute total library value to developers and to publishers without double counting."""
    crawl = Crawl(spark, folder)
    developers = crawl.read(DEVELOPERS)
    publishers = crawl.read(PUBLISHERS)
    return apps.compute_studio_value_shares(
        crawl.games, crawl.apps, developers, publishers
    )


def achievement_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate app playtime by achievement difficulty."""
    crawl = Crawl(spark, folder)
    return apps.compute_achievement_engagement(crawl.games, crawl.read(ACHIEVEMENTS))
