"""Run the streaming jobs over all data in a crawl directory and return their output tables.

Output is stored in a scratch directory. ``shelfworth.jobs.streams`` runs the same jobs against a
persistent directory, so they can resume after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.functions.money import cast_decimals_to_double
from shelfworth.plans import common
from shelfworth.schemas import DUMP_LINES, GAMES, MEMBERSHIPS, PROFILES, TableSchema
from shelfworth.sources.scratch import scratch_folder
from shelfworth.sources.tables import Crawl
from shelfworth.streaming.accounts import (
    AccountsStreamJob,
    GroupStatisticsStreamJob,
    account_events,
)
from shelfworth.streaming.base import read_stream
from shelfworth.streaming.ingest import DumpIngestStreamJob
from shelfworth.streaming.ownership import DailyCrawlStreamJob, LatestOwnershipStreamJob


def _read_table_stream(crawl: Crawl, table: TableSchema) -> DataFrame:
    return read_stream(crawl.spark, crawl.path(table), table)


def stream_dump_ingest(spark: SparkSession, crawl_dir: str) -> DataFrame:
    """Stream all dump lines, ingesting each tuple exactly once, and return the Games table."""
    job = DumpIngestStreamJob(spark, scratch_folder(spark))
    job.run(_read_table_stream(Crawl(spark, crawl_dir), DUMP_LINES))
    return job.table(GAMES).read()


def stream_latest_ownership(spark: SparkSession, crawl_dir: str) -> DataFrame:
    """Return the latest ownership row per player and app, handling duplicate and late events."""
    job = LatestOwnershipStreamJob(spark, scratch_folder(spark))
    job.run(_read_table_stream(Crawl(spark, crawl_dir), GAMES))
    return job.read()


def stream_player_accounts(spark: SparkSession, crawl_dir: str) -> DataFrame:
    """Stream ownership rows and profiles and return the resulting account table."""
    crawl = Crawl(spark, crawl_dir)
    job = AccountsStreamJob(spark, scratch_folder(spark), crawl.apps, crawl.genres)
    job.run(
        account_events(
            _read_table_stream(crawl, GAMES), _read_table_stream(crawl, PROFILES)
        )
    )
    return cast_decimals_to_double(job.read())


def stream_group_statistics(spark: SparkSession, crawl_dir: str) -> DataFrame:
    """Stream memberships and return each group's size, net worth and playtime."""
    crawl = Crawl(spark, crawl_dir)
    job = GroupStatisticsStreamJob(spark, scratch_folder(spark), common.accounts(crawl))
    job.run(_read_table_stream(crawl, MEMBERSHIPS))
    return cast_decimals_to_double(job.read())


def stream_daily_crawl(spark: SparkSession, crawl_dir: str) -> DataFrame:
    """Stream ownership rows and return daily totals of rows, players, new players and value."""
    crawl = Crawl(spark, crawl_dir)
    job = DailyCrawlStreamJob(spark, scratch_folder(spark), crawl.apps)
    job.run(_read_table_stream(crawl, GAMES))
    return cast_decimals_to_double(job.read())
