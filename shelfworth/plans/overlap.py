"""Query plans for app co-ownership, group overlap and library similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.functions.money import cast_decimals_to_double
from shelfworth.operators import co_ownership, overlap
from shelfworth.plans import common
from shelfworth.sources.tables import Crawl


def co_owned_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app's top 10 co-owned apps by Jaccard similarity of their owner sets."""
    return co_ownership.find_co_owned_apps(
        co_ownership.libraries(Crawl(spark, folder).games)
    )


def frequent_game_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Find all frequent app itemsets with a minimum support of 0.5% and at least 10 owners."""
    return co_ownership.find_frequent_bundles(
        co_ownership.libraries(Crawl(spark, folder).games)
    )


def similar_libraries(spark: SparkSession, folder: str) -> DataFrame:
    """Find player pairs with large, near-duplicate libraries, such as alternate accounts."""
    return overlap.find_similar_libraries(
        co_ownership.libraries(Crawl(spark, folder).games)
    )


def group_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find group pairs sharing at least three members, with those members' total net worth."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        overlap.compute_group_overlap(crawl.memberships, common.worth(crawl))
    )
