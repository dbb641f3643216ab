"""Player segmentation by spending, country and signup cohort.

``worth`` has one row per player, as returned by ``players.player_net_worth``. Functions that
compute a quantile threshold first read it twice, so pass a stored or materialized table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfworth.functions.money import money_mean, safe_ratio
from shelfworth.functions.text import parse_creation_date
from shelfworth.joins import join_catalog, skew_aware_join
from shelfworth.operators.catalog import get_distinct_genres
from shelfworth.operators.players import (
    parse_account_created_dates,
    deduplicate_holdings,
    get_latest_profile_value,
    with_country,
    with_social_counts,
)
from shelfworth.operators.ranking import (
    compute_exact_quantiles,
    compute_medians,
    build_quantile_predicate,
    value_at,
    rank_distinct_values,
)
from shelfworth.sources.scratch import materialize

# Inclusive upper net worth quantile of each tier. Players above the last one are in the "top" tier.
TIER_QUANTILES = {"low": 0.5, "middle": 0.9, "high": 0.99}


def is_above_quantile(worth: DataFrame, fraction: float) -> Column:
    """Return whether ``NetWorth`` is strictly above its exact quantile, or null if it is null."""
    (threshold,) = compute_exact_quantiles(worth, "NetWorth", [fraction])
    return F.col("NetWorth") > F.lit(threshold)


def filter_top_spenders(worth: DataFrame, fraction: float = 0.99) -> DataFrame:
    """Return the players whose net worth is strictly above the given quantile."""
    return worth.filter(is_above_quantile(worth, fraction))


def build_top_spender_list(
    worth: DataFrame, profiles: DataFrame, fraction: float = 0.99
) -> DataFrame:
    """Return the top spenders with their latest name and their share of total net worth."""
    latest_names = get_latest_profile_value(
        profiles, F.col("personaname"), "personaname"
    )
    worth_share = safe_ratio(F.col("NetWorth"), worth.agg(F.sum("NetWorth")).scalar())
    return (
        filter_top_spenders(worth, fraction)
        .join(latest_names, "steamid", "left")
        .select("steamid", "personaname", "NumberOfGames", "NetWorth")
        .withColumn("worth_share", worth_share)
    )


def _assign_tier(worth: DataFrame) -> Column:
    tier = F.when(F.col("NetWorth").isNull(), "unknown")
    for name, upper_bound in zip(
        TIER_QUANTILES,
        compute_exact_quantiles(worth, "NetWorth", list(TIER_QUANTILES.values())),
    ):
        tier = tier.when(F.col("NetWorth") <= F.lit(upper_bound), name)
    return tier.otherwise("top").alias("tier")


def compute_spender_retention(
    worth: DataFrame, profiles: DataFrame, churn_days: int = 90
) -> DataFrame:
    """Compute Kaplan-Meier retention by spending tier and account age in years.

    A player whose profile was retrieved more than ``churn_days`` after their last logoff is treated
    as churned at that logoff; all others are right-censored at retrieval. Players with missing or
    out-of-order dates are excluded.
    """
    account_dates = profiles.groupBy("steamid").agg(
        F.min(parse_creation_date("timecreated")).alias("created"),
        F.expr("date(max(lastlogoff)) AS logoff"),
        F.expr("date(max(dateretrieved)) AS retrieved"),
    )
    account_lifetimes = account_dates.filter(
        "created <= logoff AND logoff <= retrieved"
    ).selectExpr(
        "steamid",
        f"datediff(retrieved, logoff) > {churn_days:d} AS gone",
        "int(datediff(if(gone, logoff, retrieved), created) DIV 365) AS account_year",
    )
    tier_window = Window.partitionBy("tier").orderBy("account_year")
    at_risk = F.sum("players").over(
        tier_window.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        worth.join(account_lifetimes, "steamid")
        .groupBy(_assign_tier(worth), "account_year")
        .agg(F.expr("count(*) AS players"), F.expr("count_if(gone) AS lapsed"))
        .select("tier", "account_year", at_risk.alias("at_risk"), "lapsed")
        .withColumn(
            "retained", F.product(F.expr("1 - lapsed / at_risk")).over(tier_window)
        )
    )


def summarize_spending_tiers(
    totals: DataFrame, memberships: DataFrame, friends: DataFrame
) -> DataFrame:
    """Aggregate ``players.compute_library_totals`` into total worth and mean activity per tier."""
    return (
        with_social_counts(
            totals, memberships, friends.filter("steamid_a != steamid_b")
        )
        .groupBy(_assign_tier(totals))
        .agg(
            F.expr("count(*) AS players"),
            F.expr("sum(NetWorth) AS total_worth"),
            F.expr("avg(NumberOfGames) AS mean_games"),
            F.expr("avg(coalesce(TotalPlayTime, 0)) AS mean_playtime"),
            F.expr("avg(groups) AS mean_groups"),
            F.expr("avg(friends) AS mean_friends"),
        )
    )


def country_concentration(worth: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each country's median and p90 net worth, and the share of worth held above p90.

    Players with a null net worth are excluded.
    """
    worth_with_country = with_country(worth.filter("NetWorth IS NOT NULL"), profiles)
    top_worth = F.expr(
        f"sum(if({build_quantile_predicate('below', 0.9)}, value * ties, 0))"
    )
    return (
        rank_distinct_values(worth_with_country, "NetWorth", ["country"])
        .groupBy("country")
        .agg(
            F.expr("sum(ties) AS players"),
            F.expr("sum(value * ties) AS total_worth"),
            F.expr(f"{value_at(0.5)} AS median_worth"),
            F.expr(f"{value_at(0.9)} AS p90_worth"),
            safe_ratio(top_worth, F.expr("sum(value * ties)")).alias("top_share"),
        )
    )


def aggregate_worth_by_signup_cohort(
    worth: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Aggregate library size and net worth by earliest signup year, including a null cohort."""
    signup_years = (
        parse_account_created_dates(profiles)
        .groupBy("steamid")
        .agg(F.expr("year(min(timecreated)) AS signup_year"))
    )
    worth_with_year = materialize(
        worth.join(signup_years, "steamid", "left").drop("steamid")
    )
    medians = compute_medians(worth_with_year, "NetWorth", ["signup_year"]).toDF(
        "year", "median_worth"
    )
    return (
        worth_with_year.groupBy("signup_year")
        .agg(
            F.expr("count(*) AS players"),
            F.expr("avg(NumberOfGames) AS mean_games"),
            F.expr("sum(NetWorth) AS total_worth"),
            money_mean(F.sum("NetWorth"), F.count("NetWorth")).alias("mean_worth"),
        )
        .join(medians, F.expr("signup_year <=> year"))
        .drop("year")
    )


def compare_top_spender_genre_mix(
    worth: DataFrame,
    games: DataFrame,
    apps: DataFrame,
    genres: DataFrame,
    fraction: float = 0.99,
) -> DataFrame:
    """Compute each genre's share of holdings for top spenders and other players, and the lift."""
    segments = worth.select(
        "steamid", is_above_quantile(worth, fraction).alias("is_top")
    ).dropna()
    listed_app_genres = get_distinct_genres(genres).join(
        apps.select("appid").distinct(), "appid"
    )
    app_counts = (
        skew_aware_join(deduplicate_holdings(games), segments, "steamid")
        .groupBy("appid")
        .agg(F.expr("count_if(is_top) AS top"), F.expr("count_if(NOT is_top) AS other"))
    )
    genre_counts = materialize(
        join_catalog(app_counts, listed_app_genres)
        .groupBy("genre")
        .agg(F.expr("sum(top) AS top_holdings"), F.expr("sum(other) AS other_holdings"))
    )
    shares = {
        f"{segment}_share": safe_ratio(
            F.col(count_col), genre_counts.agg(F.sum(count_col)).scalar()
        )
        for segment, count_col in (("top", "top_holdings"), ("other", "other_holdings"))
    }
    return genre_counts.withColumns(shares).withColumn(
        "lift", F.try_divide("top_share", "other_share")
    )
