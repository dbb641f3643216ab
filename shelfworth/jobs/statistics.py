"""Statistical reports on the stored result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth import schemas
from shelfworth.jobs import Report
from shelfworth.operators import (
    concentration,
    correlation,
    purchases,
    regression,
    summaries,
)
from shelfworth.operators.crawls import compute_spending_between_crawls
from shelfworth.operators.frames import drop_incomplete
from shelfworth.operators.genres import aggregate_worth_by_top_genre
from shelfworth.sources.dumps import load_sql_dump_table
from shelfworth.sources.files import write_csv
from shelfworth.sources.lines import read_lines
from shelfworth.sources.scratch import materialize
from shelfworth.sources.tables import Crawl, ResultStore, read_result


def report_concentration(spark: SparkSession, accounts: str) -> Report:
    """Report the distribution of net worth across the accounts in PlayerAccountData."""
    accounts_df = materialize(read_result(spark, accounts, schemas.ACCOUNTS))
    return {
        "Accounts": summaries.summarize_percentiles(
            accounts_df, percentiles=summaries.TAIL_PERCENTILES
        ),
        "Totals": concentration.compute_net_worth_totals(accounts_df),
        "Below and above each percentile": concentration.compute_tail_shares(
            accounts_df
        ),
        "Deciles": concentration.decile_shares(accounts_df),
    }


def report_correlations(
    spark: SparkSession, group_statistics: str, accounts: str
) -> Report:
    """Correlate group size with member averages, and library size and worth with play time."""
    groups_df = read_result(spark, group_statistics, schemas.GROUP_STATISTICS)
    accounts_df = read_result(spark, accounts, schemas.ACCOUNTS)
    return {
        "Groups": summaries.summarize_percentiles(groups_df),
        "Complete accounts": summaries.summarize_percentiles(
            drop_incomplete(accounts_df)
        ),
        "Correlations": correlation.compute_all_correlations(groups_df, accounts_df),
    }


def report_regression(
    spark: SparkSession, users: str, *, predictions: str | None = None
) -> Report:
    """Regress net worth on activity using 70% of UsersNumberOfGroups and score the holdout set."""
    users_df = materialize(read_result(spark, users, schemas.USERS))
    train_df, holdout_df = regression.train_test_split(drop_incomplete(users_df))
    model = regression.fit_multiple_regression(train_df)
    predictions_df = regression.predict_holdout(model, holdout_df)
    if predictions:
        write_csv(predictions_df, predictions)
    return {
        "Users": summaries.summarize_percentiles(users_df),
        "Correlations": correlation.compute_net_worth_correlations(users_df),
        "Model": model.terms(spark),
        "Held-out predictions": predictions_df,
    }


def report_group_regression(spark: SparkSession, group_statistics: str) -> Report:
    """Fit mean member net worth on 70% of GroupPlayerStatistics and score the holdout set."""
    groups_df = read_result(spark, group_statistics, schemas.GROUP_STATISTICS)
    model, predictions_df = regression.fit_group_worth_regression(groups_df)
    return {"Model": model.terms(spark), "Held-out predictions": predictions_df}


def report_scenarios(spark: SparkSession, users: str) -> Report:
    """Regress net worth on group count in UsersNumberOfGroups and score what-if group counts."""
    model = regression.fit_simple_regression(read_result(spark, users, schemas.USERS))
    return {"Scenarios": regression.predict_scenarios(spark, model)}


def forecast_spend(crawl: Crawl, later_games_df: DataFrame) -> DataFrame:
    """Run ``purchases.spend_forecast`` on a crawl, with labels from a later, stored games table."""
    spending_df = compute_spending_between_crawls(
        crawl.games, later_games_df, crawl.apps
    )
    feature_sources = crawl.games, crawl.apps, crawl.memberships, crawl.friends
    return purchases.spend_forecast(*feature_sources, materialize(spending_df))


def report_spend_forecast(
    spark: SparkSession, crawl: str, dump: str, *, predictions: str | None = None
) -> Report:
    """Forecast spending from a crawl and a later Games dump, and evaluate against a baseline."""
    later_games_df = materialize(
        load_sql_dump_table(read_lines(spark, dump, schemas.GAMES), schemas.GAMES)
    )
    forecast_df = forecast_spend(Crawl(spark, crawl), later_games_df)
    if predictions:
        write_csv(forecast_df, predictions)
    return {
        "Test errors": purchases.compute_forecast_rmse(forecast_df),
        "Forecast": forecast_df,
    }


def compute_stored_list_statistics(results: ResultStore) -> DataFrame:
    """Summarize array lengths and distinct IDs for the three result tables with array columns."""
    tables = {
        "Games": results.read(schemas.GAMES_AND_GENRES),
        "Members": results.read(schemas.GROUP_MEMBERS),
        "groups": results.read(schemas.PLAYER_GROUPS),
    }
    return summaries.summarize_array_columns(tables)


def report_lists(spark: SparkSession, results: str) -> Report:
    """Summarize the ID arrays of the three Parquet tables in a results folder."""
    return {"Lists": compute_stored_list_statistics(ResultStore(spark, results))}


def report_leading_genres(spark: SparkSession, results: str) -> Report:
    """Compare the accounts in a results folder by the top genre in their library."""
    result_store = ResultStore(spark, results)
    worth_by_genre_df = aggregate_worth_by_top_genre(
        result_store.read(schemas.GAMES_AND_GENRES), result_store.read(schemas.ACCOUNTS)
    )
    return {"Leading genres": worth_by_genre_df}
