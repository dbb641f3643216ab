"""Ownership, playtime and value metrics for apps and their studios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.functions.money import (
    from_cents,
    money_mean,
    parse_price,
    safe_ratio,
    to_cents,
)
from shelfworth.functions.text import normalize_studio_name
from shelfworth.joins import join_catalog, skew_aware_join
from shelfworth.operators.catalog import compute_app_values
from shelfworth.operators.players import deduplicate_holdings, with_country
from shelfworth.operators.ranking import compute_medians, value_at, rank_distinct_values
from shelfworth.sources.scratch import materialize


def compute_app_totals(games: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute ``copies``, ``total_value`` and ``total_playtime`` for each owned catalog app."""
    ownership_totals = games.groupBy("appid").agg(
        F.expr("count(*) AS owned"), F.expr("sum(playtime_forever) AS minutes")
    )
    return join_catalog(ownership_totals, compute_app_values(apps)).select(
        "appid",
        F.expr("owned * weight AS copies"),
        (from_cents(F.col("cents")) * F.col("owned")).alias("total_value"),
        F.expr("minutes * weight AS total_playtime"),
    )


def compute_app_ownership_stats(games: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute owner counts, playtime and mean owner library value per catalog app, owned or not."""
    app_values = compute_app_values(apps)
    holdings = materialize(
        join_catalog(deduplicate_holdings(games), app_values).selectExpr(
            "steamid", "appid", "minutes", "sightings * cents AS cents"
        )
    )
    library_values = holdings.groupBy("steamid").agg(
        from_cents(F.sum("cents")).alias("worth")
    )
    owner_stats = (
        skew_aware_join(holdings, library_values, "steamid")
        .groupBy("appid")
        .agg(
            F.expr("count(*) AS owners"),
            money_mean(F.sum("worth"), F.count("worth")).alias("mean_owner_worth"),
        )
    )
    playtime_stats = (
        rank_distinct_values(holdings.filter("minutes > 0"), "minutes", ["appid"])
        .groupBy("appid")
        .agg(
            F.expr("sum(ties) AS active_owners"),
            F.expr("sum(value * ties) AS total_minutes"),
            F.expr(f"{value_at(0.5)} AS median_minutes"),
        )
    )
    return (
        app_values.join(owner_stats, "appid", "left")
        .join(playtime_stats, "appid", "left")
        .selectExpr(
            "appid",
            "coalesce(owners, 0) AS owners",
            "coalesce(active_owners, 0) AS active_owners",
            "total_minutes",
            "median_minutes",
            "mean_owner_worth",
        )
    )


def estimate_playtime_percentiles(games: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate percentiles of positive playtime per app, with rank error up to ``n / accuracy``."""
    percentiles_expr = (
        f"percentile_approx(playtime_forever, array(0.5D, 0.9D, 0.99D), {accuracy:d})"
    )
    return (
        games.filter("appid IS NOT NULL AND playtime_forever > 0")
        .groupBy("appid")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"{percentiles_expr}[0] AS p50"),
            F.expr(f"{percentiles_expr}[1] AS p90"),
            F.expr(f"{percentiles_expr}[2] AS p99"),
            F.expr("max(playtime_forever) AS max_minutes"),
        )
    )


def library_value_cube(
    games: DataFrame, apps: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build a cube of copies, owners and value by country, app type and multiplayer flag.

    Rolled-up dimensions are null, and ``level`` is the grouping id, with bits 4, 2 and 1 in that
    order. Owners are deduplicated once, at the player level. Each player has one country, so owner
    counts are additive across countries.
    """
    app_dimensions = apps.groupBy("appid", "app_type", "is_multiplayer").agg(
        F.expr("count(*) AS copies"),
        F.sum(to_cents(parse_price("price"))).alias("cents"),
    )
    dimension_cols = ("app_type", "is_multiplayer")
    sum_exprs = (F.expr("sum(copies) AS copies"), F.expr("sum(cents) AS cents"))
    base_totals = (
        join_catalog(games, app_dimensions)
        .groupBy("steamid", *dimension_cols)
        .agg(*sum_exprs)
    )
    player_totals = (
        with_country(base_totals, profiles)
        .selectExpr("*", "explode(sequence(0, 3)) AS level")
        .groupBy(
            "steamid",
            "country",
            "level",
            F.expr("if((level & 2) = 0, app_type, NULL) AS app_type"),
            F.expr("if((level & 1) = 0, is_multiplayer, NULL) AS is_multiplayer"),
        )
        .agg(*sum_exprs)
    )
    country_totals = player_totals.groupBy("level", "country", *dimension_cols).agg(
        F.expr("sum(copies) AS copies"),
        F.expr("count(*) AS owners"),
        F.sum(from_cents(F.col("cents"))).alias("total_value"),
    )
    return (
        country_totals.selectExpr("*", "explode(array(0, 4)) AS worldwide")
        .groupBy(
            F.expr("level + worldwide AS level"),
            F.expr("if(worldwide = 0, country, NULL) AS country"),
            *dimension_cols,
        )
        .agg(*(F.sum(name).alias(name) for name in ("copies", "owners", "total_value")))
    )


def _get_app_studios(
    apps: DataFrame, developers: DataFrame, publishers: DataFrame
) -> DataFrame:
    """Return each catalog app's distinct studios and studio count per role, using ``''`` if none."""
    studios = (
        developers.selectExpr(
            "appid", "'developer' AS studio_role", "developer AS name"
        )
        .unionByName(
            publishers.selectExpr(
                "appid", "'publisher' AS studio_role", "publisher AS name"
            )
        )
        .select("appid", "studio_role", normalize_studio_name("name").alias("studio"))
        .filter("studio != ''")
        .distinct()
    )
    join_keys = ["appid", "studio_role"]
    studios_with_counts = skew_aware_join(
        studios,
        studios.groupBy(*join_keys).agg(F.expr("count(*) AS studios")),
        join_keys,
    )
    return (
        apps.select("appid")
        .distinct()
        .selectExpr("appid", "explode(array('developer', 'publisher')) AS studio_role")
        .join(studios_with_counts, join_keys, "left")
        .fillna({"studio": "", "studios": 1})
        .withColumn("studio_id", F.xxhash64("studio_role", "studio"))
    )


def compute_studio_value_shares(
    games: DataFrame, apps: DataFrame, developers: DataFrame, publishers: DataFrame
) -> DataFrame:
    """Attribute total library value to developers and, separately, to publishers.

    An app's value is split equally among its studios in a role, so both roles sum to the same
    total. Apps with no credited studio are attributed to the studio ``''``.
    """
    app_studios = _get_app_studios(apps, developers, publishers)
    app_values = materialize(
        compute_app_totals(games, apps).selectExpr(
            "appid", "coalesce(total_value, 0) AS value"
        )
    )
    studio_cols = ["studio_role", "studio"]
    studio_totals = (
        join_catalog(app_values, app_studios)
        .groupBy("studio_id", *studio_cols)
        .agg(
            F.expr("count(*) AS apps"),
            F.expr("sum(CAST(value AS DOUBLE) / studios) AS total_value"),
        )
    )
    owner_counts = (
        join_catalog(games, app_studios)
        .groupBy("studio_id")
        .agg(F.expr("count(DISTINCT steamid) AS owners"))
    )
    value_share = safe_ratio(
        F.col("total_value"), app_values.agg(F.sum("value")).scalar()
    )
    return studio_totals.join(owner_counts, "studio_id").select(
        *studio_cols, "apps", "owners", "total_value", value_share.alias("value_share")
    )


def compute_achievement_engagement(
    games: DataFrame, achievements: DataFrame
) -> DataFrame:
    """Aggregate playtime metrics by achievement completion rate.

    Apps are bucketed by the median unlock percentage of their achievements. Bands 0 to 9 each
    span ten percentage points, and band -1 contains the apps without a valid achievement.
    """
    valid_achievements = achievements.filter("percentage BETWEEN 0 AND 100").distinct()
    bands = compute_medians(valid_achievements, "percentage", ["appid"]).selectExpr(
        "appid", "CAST(least(floor(median / 10), 9) AS INT) AS band"
    )
    playtime_stats = (
        deduplicate_holdings(games)
        .groupBy("appid")
        .agg(
            F.expr("count(*) AS holdings"),
            F.expr("count_if(minutes > 0) AS played"),
            F.expr("count(minutes) AS timed"),
            F.expr("sum(minutes) AS minutes"),
        )
    )
    return (
        playtime_stats.join(bands, "appid", "left")
        .groupBy(F.expr("coalesce(band, -1) AS band"))
        .agg(
            F.expr("count(*) AS apps"),
            F.expr("sum(holdings) AS holdings"),
            F.expr("sum(played) / sum(holdings) AS played_share"),
            F.expr("try_divide(sum(minutes), sum(timed)) AS mean_minutes"),
        )
    )
