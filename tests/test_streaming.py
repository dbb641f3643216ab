"""Test that streaming jobs match batch results given out-of-order micro-batches and a crash."""

import os
import random

import pytest

from shelfworth import schemas
from shelfworth.plans import common, ingest_sql, streams_sql
from shelfworth.sources.tables import Crawl
from shelfworth.sources.versioned import AppendTable
from shelfworth.streaming.accounts import (
    AccountsStreamJob,
    GroupStatisticsStreamJob,
    account_events,
)
from shelfworth.streaming.base import read_stream
from shelfworth.streaming.ingest import DumpIngestStreamJob
from shelfworth.streaming.ownership import DailyCrawlStreamJob, LatestOwnershipStreamJob
from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.made_up import make_edge_case_tables, write_table
from tests.stopping import stopped_before_marking


@pytest.fixture
def crawl(spark, awkward_crawl):
    return Crawl(spark, awkward_crawl)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that randomly splits each table into four files, fed over three job runs.

    The second run crashes after writing a batch to the ``crash_at`` table but before committing it.
    """

    def run_with_restarts(make_job, tables, crash_at, combine=lambda stream: stream):
        rows_by_table = make_edge_case_tables()
        for table in tables:
            random.Random(1).shuffle(rows_by_table[table])

        def process_chunks(*chunk_ids):
            for table in tables:
                for chunk_id in chunk_ids:
                    path = tmp_path / table.name / f"{chunk_id}.parquet"
                    write_table(path, table, rows_by_table[table][chunk_id::4])
                    # Backdate each file's modification time to a month before the previous file's.
                    os.utime(path, (0, 1_600_000_000 - chunk_id * 30 * 86_400))
            job = make_job(str(tmp_path / "store"))
            streams = (
                read_stream(spark, str(tmp_path / table.name), table, 1)
                for table in tables
            )
            job.run(combine(*streams))
            return job

        process_chunks(0)
        with stopped_before_marking(f"/{crash_at}/"):
            process_chunks(1)
        return process_chunks(2, 3)

    return run_with_restarts


def test_dump_ingest_matches_batch(spark, crawl, feed):
    job = feed(
        lambda store: DumpIngestStreamJob(spark, store),
        [schemas.DUMP_LINES],
        crash_at="rejects",
    )
    for table in (schemas.GAMES, schemas.PROFILES, schemas.GENRES):
        expected_sql = ingest_sql.select_typed_rows(
            ingest_sql.SQL_DUMP_ROWS, table, "line_id", "tuple_no"
        )
        assert_rows_equal(
            job.table(table).read(), fetch_sql_rows(crawl.folder, expected_sql)
        )
    reject_count_sql = f"SELECT sum(broken_statements + rejected_tuples) FROM ({ingest_sql.SQL_DUMP_AUDIT})"
    assert [(job.rejects().read().count(),)] == fetch_sql_rows(
        crawl.folder, reject_count_sql
    )


def test_latest_ownership_matches_batch(spark, crawl, feed):
    job = feed(
        lambda store: LatestOwnershipStreamJob(spark, store),
        [schemas.GAMES],
        crash_at="ownership",
    )
    assert_rows_equal(
        job.read(), fetch_sql_rows(crawl.folder, streams_sql.STREAM_LATEST_OWNERSHIP)
    )


@pytest.mark.parametrize("crash_at", ["profiles", "PlayerAccountData"])
def test_accounts_match_batch(spark, crawl, feed, crash_at):
    job = feed(
        lambda store: AccountsStreamJob(spark, store, crawl.apps, crawl.genres),
        [schemas.GAMES, schemas.PROFILES],
        crash_at,
        combine=account_events,
    )
    assert_rows_equal(
        job.read(), fetch_sql_rows(crawl.folder, streams_sql.STREAM_PLAYER_ACCOUNTS)
    )


def test_group_statistics_match_batch(spark, crawl, feed):
    job = feed(
        lambda store: GroupStatisticsStreamJob(spark, store, common.accounts(crawl)),
        [schemas.MEMBERSHIPS],
        crash_at="GroupPlayerStatistics",
    )
    assert_rows_equal(
        job.read(), fetch_sql_rows(crawl.folder, streams_sql.STREAM_GROUP_STATISTICS)
    )


@pytest.mark.parametrize("crash_at", ["days", "visits"])
def test_daily_crawl_matches_batch(spark, crawl, feed, crash_at):
    job = feed(
        lambda store: DailyCrawlStreamJob(spark, store, crawl.apps),
        [schemas.GAMES],
        crash_at,
    )
    assert_rows_equal(
        job.read(), fetch_sql_rows(crawl.folder, streams_sql.STREAM_DAILY_CRAWL)
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    job = LatestOwnershipStreamJob(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "games"
    input_dir.mkdir()
    query = job.start(
        read_stream(spark, str(input_dir), schemas.GAMES), every="100 milliseconds"
    )
    try:
        for num_observations, minutes in enumerate((30, 10), start=1):
            # Write to a hidden file, then rename: files must appear atomically in a stream source.
            write_table(input_dir / "_next", schemas.GAMES, [(1, 10, None, minutes)])
            (input_dir / "_next").rename(input_dir / f"{num_observations}.parquet")
            # The first call may return after a file listing that began before this file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows_equal(job.read(), [(1, 10, None, 30, None, num_observations)])
    finally:
        query.stop()


def test_rejects_existing_tables_without_checkpoint(spark, crawl, tmp_path):
    (tmp_path / LatestOwnershipStreamJob.name / "ownership").mkdir(parents=True)
    stream = read_stream(spark, crawl.path(schemas.GAMES), schemas.GAMES)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        LatestOwnershipStreamJob(spark, str(tmp_path)).run(stream)


@pytest.mark.parametrize("state", ["totals", "visits"])
def test_single_player_batch_reads_one_state_bucket(
    spark, sample_crawl, tmp_path, monkeypatch, state
):
    crawl = Crawl(spark, sample_crawl)
    store = str(tmp_path)
    job = DailyCrawlStreamJob(spark, store, crawl.apps)
    batch_df = crawl.games.dropna()
    if state == "totals":
        job = AccountsStreamJob(spark, store, crawl.apps, crawl.genres)
        batch_df = account_events(batch_df, crawl.profiles)
    job.apply(batch_df, 0)

    scanned_files = set()
    original_scan = AppendTable._scan

    def scan_spy(table, parts, only=None):
        df = original_scan(table, parts, only)
        scanned_files.update(
            file for file in df.inputFiles() if f"/{state}/0000000000" in file
        )
        return df

    monkeypatch.setattr(AppendTable, "_scan", scan_spy)
    job.apply(spark.createDataFrame(batch_df.take(1), batch_df.schema), 1)
    assert (
        len(scanned_files) == 1
        and len([*tmp_path.glob(f"*/{state}/0000000000*/*/*.parquet")]) == 8
    )
