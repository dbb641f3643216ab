"""Test the pipeline from dump files to result tables, including resuming after a failure."""

from collections import Counter
from pathlib import Path

import pytest

from shelfworth import schemas
from shelfworth.jobs import chain
from shelfworth.plans import ingest, ingest_sql
from shelfworth.sources.lines import read_line_folders
from shelfworth.sources.tables import ResultStore
from tests.comparing import assert_rows_equal, settings, fetch_sql_rows
from tests.made_up import make_edge_case_tables, write_text_files
from tests.stopping import stopped_before_marking

ALL_STAGES = ["convert", "libraries", "accounts", "groups"]


@pytest.fixture
def dumps(tmp_path):
    return write_text_files(
        tmp_path / "my dumps", make_edge_case_tables()[schemas.DUMP_LINES]
    )


def test_failed_run_resumes_and_completed_run_restarts(
    spark, awkward_crawl, dumps, tmp_path
):
    output = str(tmp_path / "out")
    expected = fetch_sql_rows(awkward_crawl, ingest_sql.DUMP_TO_REPORTS)
    with stopped_before_marking("000001/accounts"):
        chain.dumps_to_reports(spark, dumps, output)
    # Simulate partial output left by the failed stage.
    Path(output, schemas.ACCOUNTS.name, "part-half.csv").write_text("steamid,timecre")

    assert chain.run_stages(read_line_folders(spark, dumps), output) == [
        "accounts",
        "groups",
    ]
    assert_rows_equal(
        chain.compute_control_totals(ResultStore(spark, output)), expected
    )

    report = chain.dumps_to_reports(spark, dumps, output)
    assert all(Path(output, "_runs", "000002", stage).exists() for stage in ALL_STAGES)
    assert_rows_equal(report["Result tables"], expected)
    games_rejects = (
        report["Set aside"].filter("source_table = 'Games'").drop("source_table")
    )
    assert_rows_equal(
        games_rejects, [("broken statement", 3), ("tuple does not fit", 4)]
    )


def test_failed_run_is_not_resumed_when_input_changes(spark, dumps, tmp_path):
    output = str(tmp_path / "out")
    with stopped_before_marking("000001/libraries"):
        chain.dumps_to_reports(spark, dumps, output)
    Path(dumps, "Games", "late.sql").write_text("-- one more file\n")
    assert chain.run_stages(read_line_folders(spark, dumps), output) == ALL_STAGES


def test_plan_respects_max_files_regardless_of_partition_count(spark, sample_crawl):
    spark_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, spark_conf):
        files = ingest.dump_to_reports(spark, sample_crawl).inputFiles()
    counts = Counter(Path(file).parent.name for file in files)
    assert counts[schemas.ACCOUNTS.name] > 0
    assert all(
        0 < counts[t.name] <= t.max_files for t in schemas.RESULT_TABLES if t.max_files
    )
