"""Jobs that incrementally update stored tables from a later crawl.

The tables come from ``shelfworth.sources.versioned``. They remain readable if a job is
interrupted, and rerunning a job does not change any stored value.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfworth import schemas
from shelfworth.jobs import Report
from shelfworth.jobs.convert import REJECTS
from shelfworth.operators import crawls
from shelfworth.operators.players import player_net_worth
from shelfworth.schemas import SourceTableSchema
from shelfworth.sources import dumps
from shelfworth.sources.exports import get_export_rejects, export_table
from shelfworth.sources.lines import filter_by_table, read_lines
from shelfworth.sources.scratch import materialize
from shelfworth.sources.tables import read_source
from shelfworth.sources.versioned import MergeTable, UpsertTable


def rejects_table(spark: SparkSession, store: str) -> MergeTable:
    """Return the table of records rejected from the dumps and exports applied to ``store``."""
    return MergeTable(
        spark, posixpath.join(store, REJECTS), dumps.REJECTS_DDL, DataFrame.distinct
    )


def ownership_table(spark: SparkSession, store: str) -> MergeTable:
    """Return the ownership table, with one row per player and app.

    ``crawl`` is the row's source crawl, and ``first_crawl`` is where its key first appeared.
    """
    merge_fn = partial(
        crawls.latest_ownership,
        tie_breaks=["crawl"],
        aggregates=["min(first_crawl) AS first_crawl"],
    )
    ddl = f"{schemas.GAMES.ddl}, crawl int, first_crawl int"
    return MergeTable(spark, posixpath.join(store, "ownership"), ddl, merge_fn)


def catalog_table(spark: SparkSession, store: str) -> UpsertTable:
    """Return the catalog table with all price lists applied."""
    return UpsertTable(
        spark, posixpath.join(store, "catalog"), schemas.APPS.ddl, "appid"
    )


def net_worth_table(spark: SparkSession, store: str) -> UpsertTable:
    """Return the PlayerNetWorth table. Its version matches the catalog used to compute it."""
    table = schemas.NET_WORTH
    return UpsertTable(spark, posixpath.join(store, table.name), table.ddl, "steamid")


def history_table(spark: SparkSession, store: str) -> UpsertTable:
    """Return the SCD Type 2 history table of each player's name and country."""
    return UpsertTable(
        spark, posixpath.join(store, "history"), crawls.HISTORY_DDL, "steamid"
    )


def set_aside(rejected: DataFrame, store: str) -> None:
    """Append records to the store's rejects table, skipping those already present."""
    target_table = rejects_table(rejected.sparkSession, store)
    existing_df = target_table.read()
    new_rejects_df = materialize(rejected.to(existing_df.schema).subtract(existing_df))
    if not new_rejects_df.isEmpty():
        target_table.commit(new_rejects_df, target_table.version() + 1)


def load_changes(
    lines_df: DataFrame, table: SourceTableSchema, store: str
) -> DataFrame:
    """Parse a table's dump lines into typed rows, writing invalid records to the rejects table."""
    validated_df = materialize(
        dumps.validate_records(filter_by_table(lines_df, table), [table])
    )
    set_aside(dumps.get_rejected_records(validated_df), store)
    return dumps.loaded_rows(validated_df, table).select(*table.columns)


def _load_export(
    lines_df: DataFrame, table: SourceTableSchema, store: str
) -> DataFrame:
    reject_exprs = (
        "NULL AS tuple_no",
        "'line does not fit' AS reason",
        "line_text AS text",
    )
    set_aside(get_export_rejects(lines_df).selectExpr("*", *reject_exprs), store)
    return export_table(lines_df, table)


def upsert_ownership(
    store: str, initial_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Upsert ``changes_df`` into the ownership table, which is seeded from ``initial_df``.

    Keeps the most recently retrieved row, preferring the incoming row on ties. Returns the full
    table with each key's ``outcome`` for this merge: inserted, updated or kept.
    """
    table = ownership_table(changes_df.sparkSession, store)
    version = max(table.version(), 0) + 1
    for batch_version, batch_df in ((0, initial_df), (version, changes_df)):
        table.commit(
            batch_df.selectExpr(
                "*", f"{batch_version} AS crawl", f"{batch_version} AS first_crawl"
            ),
            batch_version,
        )
    return table.read().selectExpr(
        *schemas.GAMES.columns,
        f"CASE {version} WHEN first_crawl THEN 'inserted' WHEN crawl THEN 'updated' "
        "ELSE 'kept' END AS outcome",
    )


def apply_price_list(
    store: str,
    games: DataFrame,
    initial_catalog_df: DataFrame,
    price_list_df: DataFrame,
) -> DataFrame:
    """Upsert the listed apps into the catalog and recompute net worth for their owners only.

    Returns the players whose net worth changed. If a previous run stopped between the two table
    commits, its pending changes are applied too. A price list with no changes writes nothing.
    """
    spark = games.sparkSession
    catalog = catalog_table(spark, store)
    net_worth = net_worth_table(spark, store)
    catalog.commit(initial_catalog_df, 0)
    net_worth.commit(player_net_worth(games, catalog.read(0)), 0)

    catalog.replace(price_list_df.select(*schemas.APPS.columns))
    net_worth_version = net_worth.version()
    catalog_version = catalog.version()
    if net_worth_version == catalog_version:
        return crawls.compute_worth_changes(net_worth.read(), net_worth.read().limit(0))
    revalued_df = crawls.revalue_affected_players(
        games, catalog.read(net_worth_version), materialize(catalog.read())
    )
    net_worth.commit(revalued_df, catalog_version)
    return crawls.compute_worth_changes(
        net_worth.read(net_worth_version), net_worth.read_batch(catalog_version)
    )


def record_profiles(store: str, profile_crawls: Sequence[DataFrame]) -> DataFrame:
    """Ingest profile crawls in any order and rebuild the history of the affected players.

    All observations are retained because a late-arriving crawl may split a validity interval.
    """
    spark = profile_crawls[0].sparkSession
    path = posixpath.join(store, "observations")
    observations = MergeTable(
        spark,
        path,
        crawls.OBSERVATION_DDL,
        crawls.profile_observations,
        bucket_by="steamid",
    )
    history = history_table(spark, store)

    columns = ("steamid", "dateretrieved", "personaname", "loccountrycode")
    version = observations.version() + 1
    incoming_df = reduce(
        DataFrame.unionByName,
        (crawl_df.select(*columns) for crawl_df in profile_crawls),
    )
    observations.commit(incoming_df, version)

    pending_batches = map(
        observations.read_batch, range(history.version() + 1, version + 1)
    )
    affected_players_df = (
        reduce(DataFrame.unionByName, pending_batches).select("steamid").distinct()
    )
    history.commit(
        crawls.build_profile_history(observations.read(only=affected_players_df)),
        version,
    )
    return history.read()


def merge_games(spark: SparkSession, games: str, dump: str, store: str) -> Report:
    """Upsert a Games dump into the stored ownership table, seeded from the given games."""
    changes_df = load_changes(
        read_lines(spark, dump, schemas.GAMES), schemas.GAMES, store
    )
    merged_df = upsert_ownership(
        store, read_source(spark, games, schemas.GAMES), changes_df
    )
    return {"Outcomes": merged_df.groupBy("outcome").count()}


def reprice(
    spark: SparkSession, games: str, apps: str, dump: str, store: str
) -> Report:
    """Upsert an App_ID_Info dump into the stored catalog and update the net worth table."""
    price_list_df = load_changes(
        read_lines(spark, dump, schemas.APPS), schemas.APPS, store
    )
    games_df = read_source(spark, games, schemas.GAMES)
    changes_df = apply_price_list(
        store, games_df, read_source(spark, apps, schemas.APPS), price_list_df
    )
    return {
        "Revalued": changes_df.selectExpr(
            "count(*) AS players", "sum(worth_change) AS change"
        )
    }


def track_profiles(
    spark: SparkSession,
    store: str,
    *,
    profiles: str | None = None,
    export: str | None = None,
    dump: str | None = None,
) -> Report:
    """Add Player_Summaries crawls to the stored name and country history."""
    table, profile_crawls = schemas.PROFILES, []
    if profiles:
        profile_crawls.append(read_source(spark, profiles, table))
    if export:
        profile_crawls.append(
            _load_export(read_lines(spark, export, table), table, store)
        )
    if dump:
        profile_crawls.append(
            load_changes(read_lines(spark, dump, table), table, store)
        )
    if not profile_crawls:
        raise ValueError("give at least one of profiles, export and dump")
    history_df = record_profiles(store, profile_crawls)
    count_exprs = ("count(*) AS versions", "count_if(valid_to IS NULL) AS players")
    return {"History": history_df.selectExpr(*count_exprs)}
