"""Tests for versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shelfworth.sources.scratch import materialize, release, get_scratch_root
from shelfworth.sources.versioned import AppendTable, UpsertTable, SumTable
from tests.comparing import assert_rows_equal, count_shuffled_rows
from tests.made_up import create_df

DDL = "key bigint, amount bigint"


def test_table_without_batches_is_empty(spark, tmp_path):
    table = SumTable(spark, str(tmp_path / "t"), DDL, "key")
    assert table.version() == -1
    assert (table.read().columns, table.read().count()) == (["key", "amount"], 0)


def test_duplicate_batch_is_skipped(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), DDL)
    for version in (0, 0, 1):
        table.commit(create_df(spark, DDL, [(1, version)]), version)
    assert_rows_equal(table.read(), [(1, 0), (1, 1)])
    assert_rows_equal(table.read(as_of=0), [(1, 0)])


def test_uncommitted_files_are_ignored_and_overwritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), DDL)
    table.commit(create_df(spark, DDL, [(1, 1)]), 0)
    create_df(spark, DDL, [(9, 9)]).write.parquet(str(tmp_path / "0000000001-batch"))
    assert_rows_equal(table.read(), [(1, 1)])
    table.commit(create_df(spark, DDL, [(2, 2)]), 1)
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])


def test_accumulated_batches_are_compacted_into_snapshot(spark, tmp_path):
    table = SumTable(spark, str(tmp_path), DDL, "key")
    for version in range(10):
        table.commit(
            create_df(spark, DDL, [(None, 1), (version % 2, version), (7, None)]),
            version,
        )
    assert_rows_equal(table.read(), [(None, 10), (0, 20), (1, 25), (7, None)])
    input_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert input_dirs == {"0000000008-snapshot", "0000000009-batch"}
    assert [Path(path).name for path in table.superseded()] == [
        f"{v:010d}-batch" for v in range(9)
    ]


def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), DDL, "key")
    table.commit(create_df(spark, DDL, [(1, 1), (1, 2), (2, 3)]), 0)
    table.commit(create_df(spark, DDL, [(1, 4), (1, 4), (3, 5)]), 1)
    table.compact()
    table.commit(create_df(spark, DDL, [(3, None)]), 2)
    assert_rows_equal(table.read(), [(1, 4), (1, 4), (2, 3), (3, None)])
    assert_rows_equal(table.read(only=create_df(spark, "key bigint", [(2,)])), [(2, 3)])


def test_unchanged_rows_are_read_without_shuffle(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), DDL, "key")
    initial_rows = [(key, amount) for key in range(2_000) for amount in (1, 1, None)]
    upsert_rows = [(7, 2), (7, 2), (2_000, 3)]
    table.commit(create_df(spark, DDL, initial_rows), 0)
    table.replace(create_df(spark, DDL, upsert_rows))
    filtered_df = table.read(only=create_df(spark, "key int", [(7,), (8,)]))
    assert_rows_equal(
        table.read(), [row for row in initial_rows if row[0] != 7] + upsert_rows
    )
    assert_rows_equal(filtered_df, [(7, 2), (7, 2), (8, 1), (8, 1), (8, None)])
    assert count_shuffled_rows(table.read()) < 100
    assert count_shuffled_rows(filtered_df) < 100


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert_rows_equal(df, [(0,), (1,), (2,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    dfs = materialize(spark.range(3)), spark.read.parquet(str(tmp_path / "mine"))
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in dfs]
    release(*dfs)
    assert [file.exists() for file in files] == [False, True]


def test_scratch_root_defaults_to_temp_dir_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
        == tmp_path.as_uri()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
