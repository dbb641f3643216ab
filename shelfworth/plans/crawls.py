"""Reports on changes between the main crawl, the earlier export and the later dumps.

Plans that update tables write to a scratch folder. ``shelfworth.jobs.updates`` runs the same
steps against persistent storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.functions.money import cast_decimals_to_double
from shelfworth.jobs import refresh, statistics, updates
from shelfworth.operators import crawls, graph, purchases
from shelfworth.schemas import APPS, GAMES, PROFILES
from shelfworth.sources.dumps import load_sql_dump_table
from shelfworth.sources.exports import export_table
from shelfworth.sources.scratch import materialize, scratch_folder
from shelfworth.sources.tables import Crawl


def merge_games_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the dumps into the ownership table, marking each row inserted, updated or kept."""
    crawl = Crawl(spark, folder)
    store_path = scratch_folder(spark)
    changes = updates.load_changes(crawl.dump_lines, GAMES, store_path)
    return updates.upsert_ownership(store_path, crawl.games, changes)


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of player names and countries across all three crawls."""
    crawl = Crawl(spark, folder)
    export_profiles = export_table(crawl.csv_lines, PROFILES)
    dump_profiles = load_sql_dump_table(crawl.dump_lines, PROFILES)
    return updates.record_profiles(
        scratch_folder(spark), [crawl.profiles, export_profiles, dump_profiles]
    )


def revalue_after_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return players whose net worth changes after merging the dumps' prices into the catalog."""
    crawl = Crawl(spark, folder)
    price_list = load_sql_dump_table(crawl.dump_lines, APPS)
    changes = updates.apply_price_list(
        scratch_folder(spark), crawl.games, crawl.apps, price_list
    )
    return cast_decimals_to_double(changes)


def refresh_reports_after_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the dumps to all inputs, refresh the reports and return the changes per group."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        refresh.apply_crawl(scratch_folder(spark), crawl, crawl.dump_lines)
    )


def _read_later_games(crawl: Crawl) -> DataFrame:
    dump_games = load_sql_dump_table(crawl.dump_lines, GAMES)
    return materialize(dump_games.select("steamid", "appid", "dateretrieved"))


def spending_between_crawls(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each recrawled player's spending between two crawls from newly acquired apps."""
    crawl = Crawl(spark, folder)
    spending = crawls.compute_spending_between_crawls(
        crawl.games, _read_later_games(crawl), crawl.apps
    )
    return cast_decimals_to_double(spending)


def friend_purchase_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lift over an app's baseline purchase rate when friends already own it."""
    crawl = Crawl(spark, folder)
    later_games = _read_later_games(crawl)
    edges = graph.build_friend_edges(crawl.friends)
    spending = materialize(
        crawls.compute_spending_between_crawls(crawl.games, later_games, crawl.apps)
    )
    return purchases.compute_friend_purchase_lift(
        crawl.games, later_games, spending, edges, crawl.apps
    )


def spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each player's spending by the next crawl, training on recrawled players."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        statistics.forecast_spend(crawl, _read_later_games(crawl)).drop("baseline")
    )
