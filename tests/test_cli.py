"""Tests for the command-line interface."""

from datetime import timedelta

import pytest

from spanwise import catalog
from spanwise.cli import build_parser, duration, main
from spanwise.plans.shared_sql import login_sessions
from spanwise.sources.store import Store
from spanwise.sources.tables import table_path
from tests.support import assert_rows, assert_same_table


def test_job_accepts_paths_and_gap_threshold(spark, awkward, output):
    logins_path = table_path(awkward.path, "login_events")
    for gap in ("1h", "5m"):
        main(
            [
                "job",
                "sessionize",
                "--logins",
                logins_path,
                "--output",
                output,
                "--gap",
                gap,
            ]
        )
    expected = awkward.sql(
        f"FROM {login_sessions('logged_in_at IS NOT NULL', gap_minutes=5)}"
    )
    assert_same_table(Store(spark, output).read("sessions"), expected)


def test_query_prints_and_saves_result(spark, awkward, output, capsys):
    options = [
        "--data",
        awkward.path,
        "--horizon",
        "2023-12-01/2024-01-31",
        "--save",
        output,
    ]
    main(["query", "monthly_membership", *options])
    assert "202312" in capsys.readouterr().out
    saved_df = Store(spark, output).read("monthly_membership")
    assert_rows(saved_df.select("yearmonth"), [(202312,), (202401,)])


def test_stream_processes_all_available_files(spark, awkward, output):
    input_path = table_path(awkward.path, "login_events")
    main(
        [
            "stream",
            "stream_sessions",
            "--drops",
            input_path,
            "--output",
            output,
            "--max-files",
            "1",
        ]
    )
    assert Store(spark, output).last_batch == 1


def test_every_command_has_help(capsys):
    parser = build_parser()
    groups = {"job": catalog.JOBS, "stream": catalog.STREAMS, "query": catalog.QUERIES}
    for group, functions in groups.items():
        for command in (
            [group],
            *[[group, function.__name__] for function in functions],
        ):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*command, "--help"])
            assert command[-1] in capsys.readouterr().out


def test_duration_requires_unit():
    assert duration("90s") == timedelta(minutes=1.5)
    with pytest.raises(ValueError, match="not a duration"):
        duration("90")
