"""Data quality checks to run on a crawl before relying on its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.functions.money import cast_decimals_to_double
from shelfworth.operators import audits
from shelfworth.operators.audits import audit_join_loss, count_rows_by_key
from shelfworth.operators.frames import union_with_labels
from shelfworth.plans import common
from shelfworth.schemas import APPS, FRIENDS, GAMES, GENRES, MEMBERSHIPS, PROFILES
from shelfworth.sources.tables import Crawl

_EXPECTED_UNIQUE_KEYS = {
    GAMES: ("steamid", "appid"),
    PROFILES: ("steamid",),
    MEMBERSHIPS: ("steamid", "groupid"),
    FRIENDS: ("steamid_a", "steamid_b"),
    APPS: ("appid",),
    GENRES: ("appid", "genre"),
}


def _read_valuation_inputs(crawl: Crawl) -> dict[str, DataFrame]:
    return {
        table.name: crawl.read(table)
        for table in (GAMES, APPS, GENRES, PROFILES, MEMBERSHIPS)
    }


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each valuation input table."""
    return audits.count_table_rows(_read_valuation_inputs(Crawl(spark, folder)))


def missing_creation_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Count all profiles and those missing a creation date."""
    return audits.missing_creation_dates(Crawl(spark, folder).profiles)


def load_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each input's row count and the number of profiles missing a creation date."""
    return audits.run_load_checks(_read_valuation_inputs(Crawl(spark, folder)))


def join_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows that joins silently drop due to missing apps, genres, profiles or accounts."""
    crawl = Crawl(spark, folder)
    counts_by_app = count_rows_by_key(crawl.games, "appid")
    counts_by_player = count_rows_by_key(crawl.games, "steamid")
    profile_counts = count_rows_by_key(crawl.profiles, "steamid")
    membership_counts = count_rows_by_key(crawl.memberships, "steamid")
    account_counts = count_rows_by_key(common.accounts(crawl), "steamid")
    checks = {
        "games_without_app": audit_join_loss(
            counts_by_app, count_rows_by_key(crawl.apps, "appid")
        ),
        "games_without_genre": audit_join_loss(
            counts_by_app, count_rows_by_key(crawl.genres, "appid")
        ),
        "games_without_profile": audit_join_loss(counts_by_player, profile_counts),
        "profiles_without_games": audit_join_loss(profile_counts, counts_by_player),
        "memberships_without_account": audit_join_loss(
            membership_counts, account_counts
        ),
    }
    return union_with_labels("check_name", checks)


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each input for duplicates on its expected unique key, as they inflate all totals."""
    crawl = Crawl(spark, folder)
    checks = {
        table.name: audits.audit_duplicate_keys(crawl.read(table), key_columns)
        for table, key_columns in _EXPECTED_UNIQUE_KEYS.items()
    }
    return union_with_labels("input_table", checks)


def worth_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile holdings value to account net worth across duplicates, genres and missing rows."""
    crawl = Crawl(spark, folder)
    steps = audits.reconcile_net_worth(
        crawl.games, crawl.apps, crawl.genres, crawl.profiles
    )
    return cast_decimals_to_double(steps)
