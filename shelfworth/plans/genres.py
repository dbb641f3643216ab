"""Query plans for player libraries and spending by genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.functions.money import cast_decimals_to_double
from shelfworth.operators import genres
from shelfworth.plans import common
from shelfworth.schemas import ACCOUNTS, GAMES_AND_GENRES
from shelfworth.sources.scratch import scratch_folder
from shelfworth.sources.tables import Crawl, ResultStore


def player_library(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's app IDs in ascending order, with each app repeated once per genre."""
    crawl = Crawl(spark, folder)
    return genres.player_library(crawl.games, crawl.apps, crawl.genres)


def player_games_and_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's app list and a game count for each of the 22 default genres."""
    crawl = Crawl(spark, folder)
    return genres.player_games_and_genres(crawl.games, crawl.apps, crawl.genres)


def stored_genre_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Write game lists with all discovered genres, read them back and sum each genre column."""
    crawl = Crawl(spark, folder)
    store = ResultStore(spark, scratch_folder(spark))
    tables = crawl.games, crawl.apps, crawl.genres
    genre_columns = genres.discover_genre_columns(*tables)
    store.write(
        GAMES_AND_GENRES, genres.player_games_and_genres(*tables, genre_columns)
    )
    return genres.sum_genre_columns(store.read(GAMES_AND_GENRES))


def genre_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate players and all genres in the data in long format, including zero counts."""
    crawl = Crawl(spark, folder)
    return genres.genre_crosstab(crawl.games, crawl.apps, crawl.genres)


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate copies, apps, owners, value and playtime by genre."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        genres.compute_genre_counts(crawl.games, crawl.apps, crawl.genres)
    )


def top_apps_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 apps in each genre by total library value."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        genres.get_top_apps_per_genre(crawl.games, crawl.apps, crawl.genres)
    )


def top_genre_worth(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate net worth by each player's top genre, using the stored genre and account tables."""
    store = ResultStore(spark, scratch_folder(spark), cap_files=False)
    store.write_all(
        {
            GAMES_AND_GENRES: player_games_and_genres(spark, folder),
            ACCOUNTS: common.accounts(Crawl(spark, folder)),
        }
    )
    worth_by_genre = genres.aggregate_worth_by_top_genre(
        store.read(GAMES_AND_GENRES), store.read(ACCOUNTS)
    )
    return cast_decimals_to_double(worth_by_genre)


def genre_copies_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count copies per country, pivoted on the default genres with spaces removed from names."""
    crawl = Crawl(spark, folder)
    return genres.pivot_genre_copies_by_country(
        crawl.games, crawl.genres, crawl.profiles
    )


def approx_genre_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct owners by genre and country, with subtotals and a grand total."""
    crawl = Crawl(spark, folder)
    return genres.estimate_genre_audience(crawl.games, crawl.genres, crawl.profiles)
