"""Apply an incremental crawl to all stored inputs and refresh the eight result tables.

The inputs are versioned tables that write only changed keys. The results are fully rebuilt as a
*snapshot*: a directory named after the input versions, visible to readers once marked complete.
An interrupted run therefore leaves the previous snapshot readable, and a rerun writes nothing.
"""

from __future__ import annotations

import posixpath
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworth import schemas
from shelfworth.jobs import Report, chain, updates
from shelfworth.operators import crawls, groups, players
from shelfworth.schemas import VALUATION_INPUTS, SourceTableSchema
from shelfworth.session import run_concurrently
from shelfworth.sources import dumps
from shelfworth.sources.folders import HadoopPath
from shelfworth.sources.lines import read_line_folders
from shelfworth.sources.scratch import materialize, scratch_folder
from shelfworth.sources.tables import Crawl, ResultStore
from shelfworth.sources.versioned import UpsertTable

_COMPLETE = "_COMPLETE"
# Player table columns required to build the results. The stored inputs retain all columns.
_VALUATION_COLUMNS = {
    schemas.GAMES: ["steamid", "appid", "playtime_forever"],
    schemas.PROFILES: ["steamid", "timecreated"],
    schemas.MEMBERSHIPS: ["steamid", "groupid"],
}


def input_table(
    spark: SparkSession, store: str, table: SourceTableSchema
) -> UpsertTable:
    """Return one of the five input tables with all crawls applied, keyed by its first column."""
    path = posixpath.join(store, "inputs", table.name)
    return UpsertTable(spark, path, table.ddl, table.columns[0])


def read_latest_results(spark: SparkSession, store: str) -> ResultStore | None:
    """Return the latest complete snapshot of the result tables, or None if there is none."""
    results_dir = HadoopPath(spark, posixpath.join(store, "results"))
    for snapshot_name in reversed(results_dir.children()):
        if (results_dir / snapshot_name / _COMPLETE).exists():
            return ResultStore(spark, str(results_dir / snapshot_name))
    return None


def apply_crawl(
    store: str, initial_crawl: Crawl, lines_df: DataFrame, many_files: bool = False
) -> DataFrame:
    """Apply dump lines to a store seeded from ``initial_crawl`` and return the changes per group.

    Incoming rows for a player or app replace all existing rows for that key in the same table,
    unless the player's stored rows were retrieved more recently.
    """
    spark = initial_crawl.spark
    is_valuation_input = F.col("source_table").isin(
        [table.dump_name for table in VALUATION_INPUTS]
    )
    validated_df = materialize(
        dumps.validate_records(lines_df.filter(is_valuation_input), VALUATION_INPUTS)
    )
    inputs = {table: input_table(spark, store, table) for table in VALUATION_INPUTS}

    def upsert_input(table: SourceTableSchema) -> None:
        inputs[table].commit(initial_crawl.read(table), 0)
        changes_df = dumps.loaded_rows(validated_df, table).select(*table.columns)
        if "dateretrieved" in table.columns:
            changes_df = crawls.drop_stale_changes(
                materialize(changes_df), inputs[table].read()
            )
        inputs[table].replace(changes_df)

    @cache
    def stage_input(table: SourceTableSchema) -> str:
        path = scratch_folder(spark)
        inputs[table].read().select(
            _VALUATION_COLUMNS.get(table, table.columns)
        ).write.parquet(path)
        return path

    write_rejects = partial(
        updates.set_aside, dumps.get_rejected_records(validated_df), store
    )
    run_concurrently(
        spark, [write_rejects, *(partial(upsert_input, table) for table in inputs)]
    )

    previous_results = read_latest_results(spark, store)
    snapshot_name = "-".join(f"{table.version():06d}" for table in inputs.values())
    snapshot_dir = HadoopPath(spark, posixpath.join(store, "results", snapshot_name))
    if not (snapshot_dir / _COMPLETE).exists():
        for stage in chain.build_valuation_stages(
            spark, stage_input, str(snapshot_dir), many_files
        ).values():
            stage()
        (snapshot_dir / _COMPLETE).touch()
    old_stats_df = (
        previous_results.read(schemas.GROUP_STATISTICS)
        if previous_results
        else _compute_group_statistics(initial_crawl)
    )
    return crawls.compare_group_statistics(
        old_stats_df,
        ResultStore(spark, str(snapshot_dir)).read(schemas.GROUP_STATISTICS),
    )


def _compute_group_statistics(crawl: Crawl) -> DataFrame:
    totals_df = players.compute_player_totals(crawl.games, crawl.apps, crawl.genres)
    weighted_accounts_df = players.build_weighted_accounts(crawl.profiles, totals_df)
    return groups.group_statistics(
        crawl.memberships, weighted_accounts_df, repeats="repeats"
    )


def refresh_reports(
    spark: SparkSession,
    crawl: str,
    dump_folder: str,
    store: str,
    *,
    many_files: bool = False,
) -> Report:
    """Apply a folder of dumps to a store seeded from the crawl and refresh all result tables."""
    lines_df = read_line_folders(spark, dump_folder)
    changes_df = apply_crawl(store, Crawl(spark, crawl), lines_df, many_files)
    results = read_latest_results(spark, store)
    return {
        "Groups": changes_df,
        f"Result tables in {results.folder}": chain.compute_control_totals(results),
    }
