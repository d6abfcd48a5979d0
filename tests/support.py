"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any
from unittest.mock import patch
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spintally.model import ALL_TABLES, COUNT_COLUMNS, TRACK_STATE, USER_STATE, Table
from spintally.queries.base import SETTINGS
from spintally.sources.folders import Journal
from spintally.sources.tables import table_location

Row = dict[str, Any]

TODAY = SETTINGS.run_date
MIDNIGHT = datetime(TODAY.year, TODAY.month, TODAY.day, tzinfo=UTC)
DEFAULT_IDS = {"group_id": 1, "station_id": 10, "track_id": 100, "user_id": 1}


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def count_row(age: int = 1, **values: Any) -> Row:
    return (
        DEFAULT_IDS
        | {"date_type": "D", "startdate": days_ago(age)}
        | dict.fromkeys(COUNT_COLUMNS, 0)
        | values
    )


def user_row(**values: Any) -> Row:
    return _state_row(USER_STATE) | values


def track_row(**values: Any) -> Row:
    return _state_row(TRACK_STATE) | values


def event_row(event_id: int, hour: float = 12, **values: Any) -> Row:
    timestamp = MIDNIGHT + timedelta(hours=hour)
    return (
        DEFAULT_IDS
        | {
            "event_id": event_id,
            "received_at": timestamp,
            "event_time": timestamp,
            "event_type": "play",
        }
        | values
    )


def change_row(change_id: int, hour: float = 12, **values: Any) -> Row:
    metadata = {
        "change_id": change_id,
        "changed_at": MIDNIGHT + timedelta(hours=hour),
        "change_type": "upsert",
    }
    return metadata | count_row(**values)


def _state_row(table: Table) -> Row:
    ids = {name: DEFAULT_IDS[name] for name in table.key}
    return (
        dict.fromkeys(table.columns, 0)
        | ids
        | {"stamp_date": days_ago(1), "wilson_score": 0.5}
    )


def make_arrow_table(table: Table, rows: Iterable[Row]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[Row]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(table_dir: Path, rows_by_table: Mapping[Table, Iterable[Row]]) -> str:
    """Write all tables to `table_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    table_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            table_location(str(table_dir), table),
        )
    return str(table_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a floating-point tolerance."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual_table) == _column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    expected_table = pa.table(
        [
            column.cast(dtype)
            for column, dtype in zip(expected_table, actual_table.schema.types)
        ],
        actual_table.column_names,
    )
    fields_floats_last = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual_table[field.name]
        expected_col = expected_table[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-13,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After `df.collect()`, this is the final adaptive query execution (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the total number of rows shuffled or written by the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    total = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield total
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_row_counts = []
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # In a long session the status store evicts stages: skipped ones first (they wrote no rows), then the oldest.
        with suppress(Py4JJavaError):
            stage = status_store.lastStageAttempt(stage_id)
            if stage.numCompleteTasks():
                stage_row_counts.append(
                    stage.shuffleWriteRecords() + stage.outputRecords()
                )
    assert len(stage_row_counts) >= len(
        job_ids
    ), "the session has forgotten a stage that ran"
    total.append(sum(stage_row_counts))


def data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def outage_at_commit(number: int) -> Iterator[None]:
    """Allow the first `number - 1` commits, then fail every later commit after its data has been written."""
    original_add, attempts = Journal.add, []

    def failing_add(journal: Journal, **changes: Any) -> None:
        attempts.append(journal)
        if len(attempts) >= number:
            raise SimulatedCrash
        original_add(journal, **changes)

    with patch.object(Journal, "add", failing_add):
        yield
