"""Resumable end-to-end pipeline from SQL dumps to the eight result tables.

Each run has a numbered folder under ``<output>/_runs``. A stage writes a completion marker there
once all its tables are written. A resumed run skips completed stages and reruns the rest in full.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import cache, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfworth import schemas
from shelfworth.jobs import Report, convert, valuation
from shelfworth.operators.frames import union_with_labels
from shelfworth.schemas import SourceTableSchema
from shelfworth.sources.folders import HadoopPath
from shelfworth.sources.lines import read_line_folders
from shelfworth.sources.scratch import scratch_folder
from shelfworth.sources.tables import ResultStore, read_source

_CONVERTED_DIR = "csv"
_CONTROL_TOTALS = {
    schemas.NET_WORTH: "NetWorth",
    schemas.NET_WORTH_SUMMARY: "NULL",
    schemas.ACCOUNTS: "NetWorth",
    schemas.GAMES_AND_GENRES: "size(Games)",
    schemas.GROUP_STATISTICS: "NetWorthOfGroup",
    schemas.USERS: "NetWorth",
    schemas.GROUP_MEMBERS: "size(Members)",
    schemas.PLAYER_GROUPS: "size(groups)",
}


def build_valuation_stages(
    spark: SparkSession,
    get_path: Callable[[SourceTableSchema], str],
    output: str,
    many_files: bool,
) -> dict[str, Callable[[], Report]]:
    """Return the ordered stages that build the eight tables. Each resolves its paths when run."""
    write_options = {"output": output, "many_files": many_files}
    accounts_path = ResultStore(spark, output).path(schemas.ACCOUNTS)
    games, apps, profiles, genres, memberships = schemas.VALUATION_INPUTS
    return {
        "libraries": lambda: valuation.value_libraries(
            spark, get_path(games), get_path(apps), **write_options
        ),
        "accounts": lambda: valuation.build_accounts(
            spark, *map(get_path, (games, apps, profiles, genres)), **write_options
        ),
        "groups": lambda: valuation.build_groups(
            spark, accounts_path, get_path(memberships), **write_options
        ),
    }


def _build_stages(
    lines: DataFrame, output: str, many_files: bool
) -> dict[str, Callable[[], Report]]:
    spark = lines.sparkSession
    csv_dir = posixpath.join(output, _CONVERTED_DIR)

    @cache
    def resolve_path(table: SourceTableSchema) -> str:
        path = posixpath.join(csv_dir, table.dump_name)
        if table != schemas.GAMES:
            return path
        # Games is the largest table and two stages read it, so parse its CSV once into Parquet.
        parquet_path = scratch_folder(spark)
        games = read_source(spark, path, table)
        games.select("steamid", "appid", "playtime_forever").write.parquet(parquet_path)
        return parquet_path

    convert_stage = partial(
        convert.lines_to_csv, lines, csv_dir, cap_files=not many_files
    )
    return {"convert": convert_stage} | build_valuation_stages(
        spark, resolve_path, output, many_files
    )


def _input_fingerprint(lines: DataFrame) -> str | None:
    """Hash the input files' paths, sizes and modification times; None if there are no files."""
    files = lines.inputFiles()
    if not files:
        return None
    listing = lines.sparkSession.read.format("binaryFile").load([*map(unquote, files)])
    (digest,) = listing.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"input-{digest}"


def run_stages(
    lines: DataFrame, output: str, fresh: bool = False, many_files: bool = False
) -> list[str]:
    """Build all tables from dump lines and return the names of the stages that ran.

    Unless ``fresh`` is set, resume the last run if it is incomplete and its inputs are unchanged.
    """
    stages = _build_stages(lines, output, many_files)
    fingerprint = _input_fingerprint(lines)
    runs_dir = HadoopPath(lines.sparkSession, posixpath.join(output, "_runs"))
    run_id = max(map(int, runs_dir.children()), default=0)
    markers = set((runs_dir / f"{run_id:06d}").children())
    if fresh or fingerprint not in markers or markers.issuperset(stages):
        run_id, markers = run_id + 1, set()
        if fingerprint:
            (runs_dir / f"{run_id:06d}" / fingerprint).touch()

    pending = [name for name in stages if name not in markers]
    for name in pending:
        stages[name]()
        (runs_dir / f"{run_id:06d}" / name).touch()
    return pending


def compute_control_totals(results: ResultStore) -> DataFrame:
    """Return each result table's row count and control total (summed net worth or array size)."""
    totals = {
        table.name: results.read(table).selectExpr(
            "count(*) AS row_count", f"CAST(sum({measure}) AS DOUBLE) AS control_total"
        )
        for table, measure in _CONTROL_TOTALS.items()
    }
    return union_with_labels("output_table", totals)


def dumps_to_reports(
    spark: SparkSession,
    dump_folder: str,
    output: str,
    *,
    fresh: bool = False,
    many_files: bool = False,
) -> Report:
    """Build the eight result tables from a folder of SQL dumps, resuming an interrupted run."""
    run_stages(read_line_folders(spark, dump_folder), output, fresh, many_files)
    rejects = spark.read.parquet(
        posixpath.join(output, _CONVERTED_DIR, convert.REJECTS)
    )
    return {
        "Set aside": rejects.groupBy("source_table", "reason").count(),
        "Result tables": compute_control_totals(ResultStore(spark, output)),
    }
