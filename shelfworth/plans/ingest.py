"""Query plans for ingesting SQL dumps and legacy CSV exports.

These plans read tables of raw text lines. ``shelfworth.jobs.convert`` and ``shelfworth.jobs.chain``
read folders of text files instead, and write both the parsed tables and the rejected records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.functions.money import cast_decimals_to_double
from shelfworth.jobs import chain, convert
from shelfworth.operators.players import compute_library_totals
from shelfworth.schemas import GAMES, PROFILES, TYPED_PROFILES
from shelfworth.sources import dumps, exports
from shelfworth.sources.scratch import scratch_folder
from shelfworth.sources.tables import Crawl, ResultStore


def sql_dump_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each dump tuple into a keyed raw record, without requiring a schema."""
    return dumps.parse_sql_dump_rows(Crawl(spark, folder).dump_lines)


def sql_dump_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load profiles from the dumps as a typed table, with source line IDs and tuple numbers."""
    return dumps.load_sql_dump_table(Crawl(spark, folder).dump_lines, PROFILES)


def sql_dump_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile line and tuple counts for each dump file to detect data loss."""
    return dumps.audit_sql_dump(Crawl(spark, folder).dump_lines)


def sql_dump_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the dumps of all nine tables to CSV files with headers and read them back."""
    output_dir = scratch_folder(spark)
    convert.lines_to_csv(Crawl(spark, folder).dump_lines, output_dir)
    return convert.read_converted(spark, output_dir)


def dump_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build the eight result tables from the dumps alone; return row counts and control totals."""
    output_dir = scratch_folder(spark)
    chain.run_stages(Crawl(spark, folder).dump_lines, output_dir)
    return chain.compute_control_totals(ResultStore(spark, output_dir))


def read_csv_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Load profiles from the SQL-quoted CSV export as a typed table."""
    return exports.export_table(Crawl(spark, folder).csv_lines, TYPED_PROFILES)


def csv_export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return export lines that are neither headers nor valid records, for manual repair."""
    return exports.get_export_rejects(Crawl(spark, folder).csv_lines)


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each exported column from all of its values."""
    return exports.infer_column_types(Crawl(spark, folder).csv_lines)


def net_worth_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Compute game count, net worth and playtime per player directly from the ownership export."""
    crawl = Crawl(spark, folder)
    return cast_decimals_to_double(
        compute_library_totals(exports.export_table(crawl.csv_lines, GAMES), crawl.apps)
    )
