"""Test the command-line interface."""

import pytest

from shelfworth import cli, schemas
from shelfworth.plans import players_sql
from shelfworth.sources.tables import Crawl
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "value-libraries games",
        "build-accounts games apps profiles",
        "build-groups accounts",
        "convert-dump dump output a,b many",
        "find-player table 1.5",
        "run-plan no_such_plan crawl",
    ],
)
def test_rejects_missing_and_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2


@pytest.mark.parametrize(
    "command", ["", *(job.__name__.replace("_", "-") for job in cli.JOBS)]
)
def test_every_command_has_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command.split(), "--help"])
    assert exc_info.value.code == 0
    assert "usage:" in capsys.readouterr().out


def test_plans_are_listed(capsys):
    cli.main(["list-plans"])
    assert "lorenz_curve" in capsys.readouterr().out


def test_run_plan_writes_and_prints_results(spark, awkward_crawl, tmp_path, capsys):
    output = str(tmp_path / "out")
    cli.main(
        [
            "run-plan",
            "player_net_worth",
            awkward_crawl,
            "--output",
            output,
            "--show",
            "2",
        ]
    )
    assert "NumberOfGames" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(output), awkward_crawl, players_sql.PLAYER_NET_WORTH
    )


def test_streaming_commands_share_a_store(spark, awkward_crawl, tmp_path, capsys):
    crawl = Crawl(spark, awkward_crawl)
    inputs = [
        *map(
            crawl.path, (schemas.GAMES, schemas.APPS, schemas.PROFILES, schemas.GENRES)
        )
    ]
    cli.main(["build-accounts", *inputs, "--output", str(tmp_path), "--show", "0"])
    accounts_path = str(tmp_path / schemas.ACCOUNTS.name)
    for command, paths, column in (
        ("stream-dumps", [crawl.path(schemas.DUMP_LINES)], "row_count"),
        ("stream-ownership", inputs[:1], "sightings"),
        ("stream-accounts", inputs, "timecreated"),
        (
            "stream-groups",
            [accounts_path, crawl.path(schemas.MEMBERSHIPS)],
            "NetWorthOfGroup",
        ),
        ("stream-days", inputs[:2], "new_players"),
    ):
        cli.main([command, *paths, str(tmp_path / "store"), "--show", "1"])
        stdout = capsys.readouterr().out
        assert column in stdout
        assert "only showing top 1 row" in stdout
