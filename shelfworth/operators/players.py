"""Player-level game ownership and library valuation.

A player's net worth is the sum of the catalog prices of their games. The valuation tables use the
crawl data without deduplication: duplicate rows are counted, and unmatched rows are dropped.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworth.functions.money import from_cents
from shelfworth.functions.text import normalize_country_code, parse_creation_date
from shelfworth.joins import join_catalog, skew_aware_join
from shelfworth.operators.catalog import (
    compute_app_values,
    get_game_prices,
    get_highest_prices,
)


def join_game_prices(games: DataFrame, apps: DataFrame) -> DataFrame:
    """Join ownership rows to the catalog to add ``Price``, returning one row per catalog match."""
    return join_catalog(
        games.select("appid", "steamid", "playtime_forever"), get_game_prices(apps)
    )


def join_game_genres(priced_games: DataFrame, genres: DataFrame) -> DataFrame:
    """Join priced games to genres to add ``Genre``, returning one row per genre match."""
    return join_catalog(priced_games, genres.selectExpr("appid", "genre AS Genre"))


def compute_player_totals(
    games: DataFrame, apps: DataFrame, genres: DataFrame | None = None
) -> DataFrame:
    """Compute ``NumberOfGamesOwned, NetWorth, TotalPlayTime`` per player. All-null sums are null.

    Equivalent to aggregating ``join_game_prices``, or ``join_game_genres`` if ``genres`` is given.
    In the latter case, a game with three genres counts three times and a game with no genre is
    excluded, as the account table's definition requires.
    """
    return (
        join_catalog(games, compute_app_values(apps, genres))
        .groupBy("steamid")
        .agg(
            F.expr("sum(weight) AS NumberOfGamesOwned"),
            from_cents(F.sum("cents")).alias("NetWorth"),
            F.expr("sum(playtime_forever * weight) AS TotalPlayTime"),
        )
    )


def compute_library_totals(games: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute ``NumberOfGames, NetWorth, TotalPlayTime`` per player, ignoring genres.

    Only players who own a listed app are included.
    """
    return compute_player_totals(games, apps).withColumnRenamed(
        "NumberOfGamesOwned", "NumberOfGames"
    )


def player_net_worth(games: DataFrame, apps: DataFrame) -> DataFrame:
    """Build the net worth table: ``compute_library_totals`` without playtime."""
    return compute_library_totals(games, apps).drop("TotalPlayTime")


def parse_account_created_dates(profiles: DataFrame) -> DataFrame:
    """``steamid, timecreated`` per profile row, the sign-up time reduced to a date or null."""
    return profiles.select(
        "steamid", parse_creation_date("timecreated").alias("timecreated")
    )


def player_accounts(profiles: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the account table by joining each profile row's creation date to the player totals."""
    return skew_aware_join(parse_account_created_dates(profiles), totals, "steamid")


def build_weighted_accounts(profiles: DataFrame, totals: DataFrame) -> DataFrame:
    """Return ``player_accounts`` without dates, one row per player weighted by ``repeats``."""
    return totals.join(
        profiles.groupBy("steamid").agg(F.expr("count(*) AS repeats")), "steamid"
    )


def parse_player_id(steamid: int | str) -> int:
    """Parse a player ID as a 64-bit integer. Floats are rejected, as they cannot hold 17 digits."""
    if (
        not re.fullmatch(r"-?[0-9]{1,19}", str(steamid))
        or not -(2**63) <= int(steamid) < 2**63
    ):
        raise ValueError(f"a player id must be a 64-bit integer, not {steamid!r}")
    return int(steamid)


def lookup_player(df: DataFrame, steamid: int | str) -> DataFrame:
    """Filter any table with a ``steamid`` column to a single player's rows."""
    player_id = parse_player_id(steamid)
    is_string_column = dict(df.dtypes).get("steamid") == "string"
    return df.filter(
        F.col("steamid") == (str(player_id) if is_string_column else player_id)
    )


def get_latest_profile_value(
    profiles: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Return the value from each player's latest profile, breaking ties by the greatest value."""
    profile_values = profiles.select("steamid", "dateretrieved", value.alias("value"))
    return profile_values.groupBy("steamid").agg(
        F.expr(f"max(struct(dateretrieved, value)).value AS {output_col}")
    )


def with_country(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the upper-case ``country`` of each player's latest profile, or ``unknown``."""
    countries = get_latest_profile_value(
        profiles, normalize_country_code("loccountrycode"), "country"
    )
    joined = skew_aware_join(df, countries.filter("country != ''"), "steamid", "left")
    return joined.withColumn("country", F.expr("coalesce(country, 'unknown')"))


def deduplicate_holdings(games: DataFrame) -> DataFrame:
    """Deduplicate by player and app, with the max ``minutes`` and a row count in ``sightings``."""
    return (
        games.filter("appid IS NOT NULL")
        .groupBy("steamid", "appid")
        .agg(
            F.expr("max(playtime_forever) AS minutes"), F.expr("count(*) AS sightings")
        )
    )


def compute_unplayed_library_value(games: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute each player's count and value of owned and unplayed listed apps, and cost per hour."""
    priced_holdings = join_catalog(
        deduplicate_holdings(games), get_highest_prices(apps)
    )
    return (
        priced_holdings.withColumn("minutes", F.expr("greatest(minutes, 0)"))
        .groupBy("steamid")
        .agg(
            F.expr("count(*) AS holdings"),
            from_cents(F.sum("cents")).alias("library_value"),
            F.expr("count_if(minutes = 0) AS unplayed"),
            from_cents(F.expr("sum(if(minutes = 0, cents, 0))")).alias(
                "unplayed_value"
            ),
            F.expr(
                "try_divide(sum(cents) * 60D, sum(minutes) * 100D) AS cost_per_hour"
            ),
        )
    )


def with_social_counts(
    players: DataFrame, memberships: DataFrame, friends: DataFrame
) -> DataFrame:
    """Add distinct ``groups`` and ``friends`` counts (default 0). Expects one row per player."""
    group_counts = memberships.groupBy("steamid").agg(
        F.expr("count(DISTINCT groupid) AS groups")
    )
    friend_counts = friends.groupBy(F.expr("steamid_a AS steamid")).agg(
        F.expr("count(DISTINCT steamid_b) AS friends")
    )
    joined = players.join(group_counts, "steamid", "left").join(
        friend_counts, "steamid", "left"
    )
    return joined.fillna(0, ["groups", "friends"])
