"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from shelfworth.jobs import (
    Report,
    chain,
    convert,
    refresh,
    statistics,
    streams,
    updates,
    valuation,
)
from shelfworth.operators.players import parse_player_id
from shelfworth.plans.index import TOPICS, get_all_plans, get_topic_plans
from shelfworth.session import create_spark_session
from shelfworth.sources.files import write_parquet


def run_plan(
    spark: SparkSession, plan: str, crawl: str, *, output: str | None = None
) -> Report:
    """Run a plan on a Parquet crawl folder (see list-plans for the available plans)."""
    result = get_all_plans()[plan](spark, crawl)
    if output:
        write_parquet(result, output)
        result = spark.read.parquet(output)
    return {plan: result}


JOBS: tuple[Callable[..., Report], ...] = (
    convert.convert_dump,
    convert.convert_dumps,
    convert.load_dumps,
    convert.load_exports,
    valuation.value_libraries,
    valuation.value_export,
    valuation.build_accounts,
    valuation.build_groups,
    valuation.find_player,
    statistics.report_concentration,
    statistics.report_correlations,
    statistics.report_regression,
    statistics.report_group_regression,
    statistics.report_scenarios,
    statistics.report_spend_forecast,
    statistics.report_lists,
    statistics.report_leading_genres,
    chain.dumps_to_reports,
    refresh.refresh_reports,
    updates.merge_games,
    updates.reprice,
    updates.track_profiles,
    streams.stream_dumps,
    streams.stream_ownership,
    streams.stream_accounts,
    streams.stream_groups,
    streams.stream_days,
    run_plan,
)

_HELP = {
    "accounts": "the stored PlayerAccountData table",
    "all_genres": "give every genre in the data a column, not the 22 usual ones",
    "apps": "the catalog, App_ID_Info",
    "crawl": "folder with one <table>.parquet per table",
    "dump": "file or folder with one table's SQL dump",
    "dump_folder": "folder with one subfolder of SQL dumps per table, such as Games",
    "dump_lines": "folder in which Parquet files of dump lines arrive",
    "every": "keep running and look for new files at this interval, such as '5 minutes'",
    "export": "folder with the table's SQL-quoted CSV files",
    "export_folder": "folder with one subfolder of SQL-quoted CSV files per table",
    "files": "the most CSV files to write",
    "fresh": "start from the beginning even if the last run could be resumed",
    "games": "the ownership table, Games",
    "genres": "the apps' genres, Games_Genres",
    "group_statistics": "the stored GroupPlayerStatistics table",
    "header": "the column names, separated by commas",
    "many_files": "let every task write its own file, as large crawls need",
    "memberships": "the group memberships, Groups",
    "once_per_game": "count a game once, not once per genre",
    "output": "where to write; earlier output is replaced",
    "plan": "name of the plan",
    "predictions": "store all predictions here as headed CSV",
    "profiles": "the profiles, Player_Summaries",
    "results": "folder with the result tables",
    "sql_quoted": "the CSV inputs are legacy exports that still carry SQL quoting",
    "steamid": "the player's id",
    "store": "folder in which this job keeps its tables from run to run",
    "table": "a stored table with a steamid column",
    "users": "the stored UsersNumberOfGroups table",
}


def _add_job_parser(
    subparsers: argparse._SubParsersAction, job: Callable[..., Report]
) -> None:
    """Add a subcommand: positional parameters are required and keyword-only ones become options."""
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    job_parser = subparsers.add_parser(
        job.__name__.replace("_", "-"), help=summary, description=description
    )
    job_parser.set_defaults(job=job)
    arg_options = {
        "files": {"type": int},
        "steamid": {"type": parse_player_id},
        "plan": {"choices": list(get_all_plans()), "metavar": "plan"},
    }
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        name = parameter.name
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.kind is not parameter.KEYWORD_ONLY:
            job_parser.add_argument(name, help=_HELP[name], **arg_options.get(name, {}))
        elif parameter.default is False:
            job_parser.add_argument(flag, help=_HELP[name], action="store_true")
        else:
            job_parser.add_argument(flag, help=_HELP[name], default=parameter.default)
    job_parser.add_argument(
        "--show", type=int, default=100, help="rows to print per report; 0: none"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfworth", description="Spending analytics for game store crawls."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job in JOBS:
        _add_job_parser(subparsers, job)
    subparsers.add_parser("list-plans", help="List the plans that run-plan can run.")
    return parser


def _print_plans() -> None:
    for topic in TOPICS:
        print(f"{topic}:")
        for name, plan in get_topic_plans(topic).items():
            print(f"  {name:<31}{inspect.getdoc(plan).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments, then create a Spark session, run the job and print its reports."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list-plans":
        _print_plans()
        return
    job, num_rows = args.pop("job"), args.pop("show")
    reports = job(create_spark_session(command), **args)
    if num_rows > 0:
        for title, report in reports.items():
            print(title)
            report.show(num_rows, truncate=False)
