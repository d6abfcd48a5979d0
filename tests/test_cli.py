"""Tests for the command-line interface."""

import json

import pytest

from spintally.cli import main
from spintally.model import COUNTS, EVENTS, STATE_TABLES, TRACK_STATE, USER_STATE
from spintally.sources.tables import table_location
from spintally.streaming.listening import UserLiveCounters
from tests.support import (
    TODAY,
    count_row,
    data_files,
    event_row,
    make_df,
    track_row,
    user_row,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, home):
    rows_by_table = {
        COUNTS: [count_row(age, streams_count=1) for age in range(10)],
        USER_STATE: [user_row()],
        TRACK_STATE: [track_row()],
        EVENTS: [event_row(1)],
    }
    common_args = [
        "--tables",
        write_tables(tmp_path / "tables", rows_by_table),
        "--output",
        home,
        "--run-date",
        str(TODAY),
    ]
    return lambda command, *options: main(
        [*command.split(), *common_args, *options], spark
    )


def test_status_and_changes_commands_report_published_date(
    spark, run, home, tmp_path, capsys
):
    assert run("rollover", "--until", "2024-03-06", "--user-buckets", "2") == 0
    snapshot_args = ["--snapshots", home, "--run-date", "2024-03-06"]
    assert main(["status", *snapshot_args], spark) == 0
    status = json.loads(capsys.readouterr().out)
    assert [step["rows_updated"] for step in status["steps"]] == [1, 1, 0, 0]
    assert values(
        spark.read.parquet(status["snapshots"][USER_STATE.name]), "current_week_plays"
    ) == [(6,)]

    assert (
        main(["changes", *snapshot_args, "--output", str(tmp_path / "changes")], spark)
        == 0
    )
    for table in (USER_STATE, TRACK_STATE):
        assert values(
            spark.read.parquet(table_location(tmp_path / "changes", table)),
            "changed_counters",
        ) == [(1,)]


def test_zero_fill_and_only_changed_are_mutually_exclusive(spark):
    with pytest.raises(SystemExit, match="2"):
        main(
            ["database", "--url", "jdbc:derby:unused", "--zero-fill", "--only-changed"],
            spark,
        )


def test_status_is_empty_for_date_without_run(spark, home, capsys):
    assert main(["status", "--snapshots", home], spark) == 1
    assert json.loads(capsys.readouterr().out) == {
        "state": None,
        "steps": [],
        "snapshots": {},
    }


def test_exit_code_distinguishes_failed_steps_from_rejected_input(run, tmp_path):
    assert run("rollover", "--table", f"{COUNTS.name}={tmp_path}/nowhere") == 1
    conflicting_dir = write_tables(
        tmp_path / "faulty", {USER_STATE: [user_row(), user_row(total_likes=1)]}
    )
    assert run("rollover", "--tables", conflicting_dir) == 3


@pytest.mark.parametrize(
    "options",
    [
        ["--week-days", "99"],
        ["--table", "unknown=x"],
        ["--run-date", "soon"],
        ["--user-buckets", "0"],
    ],
)
def test_invalid_options_are_usage_errors(run, options):
    with pytest.raises(SystemExit, match="2"):
        run("rollover", *options)


def test_zero_fill_writes_state_tables_as_plain_parquet(spark, run, home):
    assert run("zero-fill") == run("zero-fill") == 0
    for table in STATE_TABLES:
        assert values(
            spark.read.parquet(f"{home}/{table.name}"),
            "current_week_plays",
            "wilson_score",
        ) == [(7, 0.0)]


def test_expire_deletes_current_run_dirs_and_prints_earlier_run_dirs(
    spark, run, home, capsys, restart_program
):
    assert run("rollover", "--until", "2024-03-07", "--keep", "2") == 0
    assert capsys.readouterr().out == "" and not data_files(f"{home}/run_date={TODAY}")
    restart_program()
    assert main(["expire", home, "--keep", "1"], spark) == 0
    printed_dirs = set(capsys.readouterr().out.splitlines())
    assert (
        printed_dirs
        == {str(file.parent) for file in data_files(f"{home}/run_date=2024-03-06")}
        and len(printed_dirs) == 3
    )


def test_stream_command_runs_job_with_additional_inputs(spark, run, home, tmp_path):
    assert run("stream live-counters", "--export", str(tmp_path / "export")) == 0
    assert values(
        spark.read.parquet(str(tmp_path / "export")), "current_day_plays"
    ) == [(1,)]
    job = UserLiveCounters(spark, home, make_df(spark, USER_STATE, []), TODAY)
    assert values(job.counters.read(), "current_day_plays", "inserted") == [(1, False)]


@pytest.mark.parametrize(("name", "rows"), [("count_quality_by_day", 10)])
def test_query_command_writes_result(spark, run, home, name, rows):
    assert run(f"query {name}") == 0
    assert spark.read.parquet(home).count() == rows


def test_home_option_is_usage_error_for_stateless_query(run, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("query user_window_sums", "--home", str(tmp_path))
