"""Query plans for identifying top spenders and comparing them with other players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.functions.money import cast_decimals_to_double
from shelfworth.operators import spenders
from shelfworth.operators.players import compute_library_totals
from shelfworth.plans import common
from shelfworth.sources.scratch import materialize
from shelfworth.sources.tables import Crawl


def spending_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare low, middle, high and top spending tiers by games, playtime, groups and friends."""
    crawl = Crawl(spark, folder)
    totals = materialize(compute_library_totals(crawl.games, crawl.apps))
    return cast_decimals_to_double(
        spenders.summarize_spending_tiers(totals, crawl.memberships, crawl.friends)
    )


def spender_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the player retention rate by spending tier and years since signup."""
    crawl = Crawl(spark, folder)
    return spenders.compute_spender_retention(
        materialize(common.worth(crawl)), crawl.profiles
    )


def top_spender_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 1% of players by net worth, with their latest name and share of the total."""
    crawl = Crawl(spark, folder)
    net_worth = materialize(common.worth(crawl))
    return cast_decimals_to_double(
        spenders.build_top_spender_list(net_worth, crawl.profiles)
    )


def country_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize net worth and its concentration in each country."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        spenders.country_concentration(common.worth(crawl), crawl.profiles)
    )


def signup_cohort_worth(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate net worth and library size by signup year."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        spenders.aggregate_worth_by_signup_cohort(common.worth(crawl), crawl.profiles)
    )


def genre_mix_of_top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the genre mix of the top 1% of spenders with that of all other players."""
    crawl = Crawl(spark, folder)
    net_worth = materialize(common.worth(crawl))
    return spenders.compare_top_spender_genre_mix(
        net_worth, crawl.games, crawl.apps, crawl.genres
    )
