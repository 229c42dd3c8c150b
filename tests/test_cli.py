"""Test the CLI, from argument parsing to written output."""

import json
import shlex

import pytest

from skyledger.cli import parse_arguments
from skyledger.cli.commands import COMMANDS
from skyledger.plans.catalog import QUERIES
from skyledger.sources.topics import FolderTopic
from tests.builders import (
    cities,
    list_data_files,
    make_forecast_body,
    collect_rows,
    make_store_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""

    def run_command(command_line: str) -> None:
        arguments = parse_arguments(
            shlex.split(command_line.replace("@", f"{tmp_path}/"))
        )
        arguments.run(spark, arguments)

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse_arguments([name, "--help"])
    assert f"skyledger {name}" in capsys.readouterr().out


def test_rejects_missing_warehouse_argument(capsys):
    with pytest.raises(SystemExit, match="2"):
        parse_arguments(["refresh"])
    assert "--warehouse" in capsys.readouterr().err


def test_rejects_unsupported_query_option(run):
    with pytest.raises(SystemExit, match="status_board does not take --city-id"):
        run("query status_board --tables @none --city-id 1")


def test_every_query_is_listed_with_a_description(run, capsys):
    run("queries")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == list(QUERIES)


def test_end_to_end_from_responses_to_exports(spark, run, snapshot_of, tmp_path):
    snapshot = snapshot_of(
        city=cities("Aarhus", "Closed"),
        **make_store_tables(
            [
                (1, "2024-12-05 10:00", 4, 1, "Rain"),
                (2, "2024-12-05 10:00", -9, 1, "Snow"),
            ]
        ),
        forecast_responses=[
            (1, 1, 1, 1, "2024-12-05 12:00", 200, make_forecast_body([283.15])),
            (2, 2, 1, 1, "2024-12-05 11:00", 200, make_forecast_body([None])),
        ],
    )
    (tmp_path / "list.csv").write_text(
        "location_id,city,lat,lng\n1,Aarhus,56.15,10.21\n"
    )
    input_args = (
        f"--locations @list.csv --responses {snapshot.location('forecast_responses')}"
    )

    run(f"import --tables {snapshot.folder} --warehouse @warehouse")
    run(f"publish {input_args} --target @raw --log @log --state @publisher")
    run("bridge --source @raw --target @topic --dead-letters @dead --state @bridge")
    run("ingest --source @topic --warehouse @warehouse --state @ingest")
    run("keep latest-conditions --source @topic --output @latest --state @keeper")
    run("delete-facts --warehouse @warehouse --where 'temperature_celsius = -273'")
    run("delete-cities --warehouse @warehouse --where 'id = 2'")
    run("compact --warehouse @warehouse")
    run("refresh --warehouse @warehouse --clock 2024-12-05T13:00")
    run("export --tables @warehouse --output @site --day 2024-12-05")
    run("curve --tables @warehouse --day 2024-12-05 --city-id 1 --save @curve")
    run("replay --tables @warehouse --target @again")
    run(
        "query daily_reports_for_month --tables @warehouse --year 2024 --month 12 --save @month"
    )
    run(
        "sql 'SELECT avg_temp FROM get_monthly_report(2024, 12)' --tables @warehouse --save @mean"
    )

    def read_output(name, *columns):
        return collect_rows(spark.read.parquet(f"{tmp_path}/{name}"), *columns)

    assert read_output("latest", "city", "temperature_celsius") == [("Aarhus", 10)]
    assert read_output("month") == [("2024-12-05", 1, "Aarhus", 4, 10, 7)]
    assert read_output("curve")[11:14] == [(11, 4), (12, None), (13, 10)]
    assert read_output("mean") == [(7,)]
    assert FolderTopic(spark, f"{tmp_path}/again").read().count() == 2
    panel = json.loads(
        "".join(file.read_text() for file in list_data_files(tmp_path / "site/panels"))
    )
    assert (panel["temperature_label"], panel["chart"][11:14]) == ("10", [4, 0, 10])
