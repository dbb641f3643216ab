"""Streaming jobs that ingest folders of incoming Parquet files into persistent tables.

By default, each job processes the available data and exits, which suits scheduled runs. Setting
``every`` to a trigger interval such as ``"5 minutes"`` keeps it running. A job restarted on the
same store resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfworth import schemas
from shelfworth.jobs import Report
from shelfworth.operators.audits import count_table_rows
from shelfworth.sources.tables import read_result, read_source
from shelfworth.streaming.accounts import (
    AccountsStreamJob,
    GroupStatisticsStreamJob,
    account_events,
)
from shelfworth.streaming.base import read_stream
from shelfworth.streaming.ingest import DumpIngestStreamJob
from shelfworth.streaming.ownership import DailyCrawlStreamJob, LatestOwnershipStreamJob


def stream_dumps(
    spark: SparkSession, dump_lines: str, store: str, *, every: str | None = None
) -> Report:
    """Append incoming dump lines to one typed table per source table."""
    job = DumpIngestStreamJob(spark, store)
    job.run(read_stream(spark, dump_lines, schemas.DUMP_LINES), every)
    tables = {
        table.dump_name: job.table(table).read() for table in schemas.SOURCE_TABLES
    }
    return {"Tables": count_table_rows({**tables, "rejects": job.rejects().read()})}


def stream_ownership(
    spark: SparkSession, games: str, store: str, *, every: str | None = None
) -> Report:
    """Maintain the latest record per player and app from a stream of ownership records."""
    job = LatestOwnershipStreamJob(spark, store)
    job.run(read_stream(spark, games, schemas.GAMES), every)
    return {"Ownership": job.read()}


def stream_accounts(
    spark: SparkSession,
    games: str,
    apps: str,
    profiles: str,
    genres: str,
    store: str,
    *,
    every: str | None = None,
) -> Report:
    """Incrementally update the account table from the ownership and profile streams."""
    catalog_dfs = read_source(spark, apps, schemas.APPS), read_source(
        spark, genres, schemas.GENRES
    )
    games_stream = read_stream(spark, games, schemas.GAMES)
    job = AccountsStreamJob(spark, store, *catalog_dfs)
    job.run(
        account_events(games_stream, read_stream(spark, profiles, schemas.PROFILES)),
        every,
    )
    return {"Accounts": job.read()}


def stream_groups(
    spark: SparkSession,
    accounts: str,
    memberships: str,
    store: str,
    *,
    every: str | None = None,
) -> Report:
    """Incrementally update group statistics from PlayerAccountData and a membership stream."""
    job = GroupStatisticsStreamJob(
        spark, store, read_result(spark, accounts, schemas.ACCOUNTS)
    )
    job.run(read_stream(spark, memberships, schemas.MEMBERSHIPS), every)
    return {"Groups": job.read()}


def stream_days(
    spark: SparkSession, games: str, apps: str, store: str, *, every: str | None = None
) -> Report:
    """Maintain daily aggregates for an ongoing crawl, including corrections to earlier days."""
    job = DailyCrawlStreamJob(spark, store, read_source(spark, apps, schemas.APPS))
    job.run(read_stream(spark, games, schemas.GAMES), every)
    return {"Days": job.read().orderBy("crawl_date")}
