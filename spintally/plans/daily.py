"""The daily job: refresh user rows, refresh track rows, score track rows, score user rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from itertools import takewhile
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession

from spintally.model import (
    COUNTS,
    JOB_TABLES,
    ROLLING_TABLES,
    STATE_TABLES,
    TRACK_STATE,
    TRACK_TOTALS,
    USER_STATE,
    USER_TOTALS,
    Table,
)
from spintally.operators.joins import union_all
from spintally.operators.keys import (
    find_conflicting_keys,
    find_conflicting_rows,
    find_duplicate_keys,
)
from spintally.operators.rollover import refresh_tracks, refresh_users
from spintally.operators.scoring import score_tracks, score_users
from spintally.operators.updates import Update
from spintally.session import run_in_parallel
from spintally.settings import RunSettings
from spintally.sources.snapshots import (
    CONFLICTS,
    RUNNING,
    STATUS,
    Basis,
    RunDay,
    SnapshotStore,
)
from spintally.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A job step that updates a target state table from a source table."""

    number: int
    name: str
    target: Table
    source: Table
    plan: Callable[[DataFrame, DataFrame, RunSettings], Update]

    def update(self, tables: Tables, settings: RunSettings) -> Update:
        return self.plan(tables.read(self.target), tables.read(self.source), settings)


REFRESH_USERS = Step(1, "refresh_users", USER_STATE, COUNTS, refresh_users)
REFRESH_TRACKS = Step(2, "refresh_tracks", TRACK_STATE, USER_STATE, refresh_tracks)
SCORE_TRACKS = Step(3, "score_tracks", TRACK_STATE, TRACK_TOTALS, score_tracks)
SCORE_USERS = Step(4, "score_users", USER_STATE, USER_TOTALS, score_users)
STEPS = (REFRESH_USERS, REFRESH_TRACKS, SCORE_TRACKS, SCORE_USERS)

_STATUS_SCHEMA = pa.schema(
    {
        "run_date": pa.date32(),
        "step_no": pa.int32(),
        "step_name": pa.string(),
        "table_name": pa.string(),
        "ok": pa.bool_(),
        "table_rows": pa.int64(),
        "rows_updated": pa.int64(),
        "rows_changed": pa.int64(),
        "message": pa.string(),
    }
)


class ConflictingKeysError(RuntimeError):
    """Raised when a rolling table has conflicting rows for a key. The rows are written to the run's quarantine."""


def run_rollover(
    tables: Tables,
    snapshots: SnapshotStore,
    settings: RunSettings | None = None,
    *,
    check_keys: bool = True,
) -> RunDay:
    """Run the four steps on `tables` and publish both state tables as snapshots for the run date.

    The inputs are never modified. A failed step is reported in the status and leaves its table unchanged,
    and later steps still run. An interrupted run resumes at its first failed or unfinished step if it is
    restarted with the same settings and inputs; any other run starts from scratch.

    Raises `ConflictingKeysError` before any update if a rolling table has conflicting rows for a key.
    Disable `check_keys` only for tables that an earlier run has validated or written.
    """
    settings = settings or RunSettings()
    run = _Run(tables, snapshots, settings)
    if check_keys:
        run.refuse_conflicts()
    for step in STEPS[run.resume() :]:
        run.execute(step)
    run.publish()
    return run.day


def preview_rollover(tables: Tables, settings: RunSettings, *steps: Step) -> Tables:
    """Lazily apply the given steps (all four by default) and return the resulting tables."""
    for step in steps or STEPS:
        df = step.update(tables, settings).rows()
        tables = tables.with_rows(
            step.target,
            df,
            f"{tables.origin(step.target)} after {step.name} by {settings}",
        )
    return tables


def get_run_signature(
    spark: SparkSession, tables: Tables, settings: RunSettings
) -> Basis:
    """Return a run's settings and input fingerprints. Stored results are reused only if this signature matches."""
    fingerprints = run_in_parallel(
        spark, *[partial(_table_fingerprint, tables, table) for table in JOB_TABLES]
    )
    inputs = {
        table.name: fingerprint for table, fingerprint in zip(JOB_TABLES, fingerprints)
    }
    return {name: str(value) for name, value in asdict(settings).items()} | inputs


def folder_labels(table: Table) -> set[str]:
    """Return the labels of the output folders that a run can write for a state table."""
    return {
        _unchanged_label(table),
        *(step.name for step in STEPS if step.target is table),
    }


class _Run:
    """A single attempt of the daily job for one run date."""

    def __init__(
        self, tables: Tables, snapshots: SnapshotStore, settings: RunSettings
    ) -> None:
        self.tables, self.settings = tables, settings
        self.day = snapshots.day(settings.run_date)
        self.buckets = snapshots.buckets
        self.basis = get_run_signature(snapshots.spark, tables, settings)
        self.reports: list[dict[str, Any]] = []
        self.unchecked: dict[Table, Exception] = {}

    def refuse_conflicts(self) -> None:
        checks = [partial(self._has_conflicts, table) for table in ROLLING_TABLES]
        invalid_tables = [
            table
            for table, found in zip(
                ROLLING_TABLES, run_in_parallel(self.day.spark, *checks)
            )
            if found
        ]
        if not invalid_tables:
            return
        quarantine_folders, duplicate_keys = {}, []
        for table in invalid_tables:
            conflicting_rows = find_conflicting_rows(self.tables.read(table), table)
            quarantine_folders[table.name], written_df = self.day.write(
                f"quarantine_{table.name}", conflicting_rows
            )
            duplicate_keys.append(find_duplicate_keys(written_df, table))
        quarantine_folders[CONFLICTS], _ = self.day.write(
            CONFLICTS, union_all(duplicate_keys)
        )
        self.day.refuse(self.basis, quarantine_folders)
        raise ConflictingKeysError(
            f"conflicting rows for a key in {', '.join(table.name for table in invalid_tables)}"
        )

    def resume(self) -> int:
        """Restore an interrupted run's completed steps up to its first failure, and return how many were restored."""
        if self.day.state == RUNNING and self.day.basis == self.basis:
            self.reports = list(takewhile(lambda report: report["ok"], self.day.steps))
        for step, report in zip(STEPS, self.reports):
            log.info(
                "step %d, %s: finished by an earlier attempt", step.number, step.name
            )
            self.tables = self.tables.with_rows(
                step.target, self.day.open(report["folder"]), report["folder"]
            )
        return len(self.reports)

    def execute(self, step: Step) -> None:
        try:
            result = self._store_update(step)
            log.info("step %d, %s: %s", step.number, step.name, result["message"])
        except Exception as error:
            result = {
                "ok": False,
                "message": f"could not update {step.target.name}: {_summarize_error(error)}",
            }
            log.error("step %d, %s: %s", step.number, step.name, result["message"])
            log.debug("step %d failed", step.number, exc_info=True)
        self.reports.append(
            {
                "step_no": step.number,
                "step_name": step.name,
                "table_name": step.target.name,
                **result,
            }
        )
        self.day.record_steps(self.basis, self.reports)

    def publish(self) -> None:
        folders = {
            report["table_name"]: report["folder"]
            for report in self.reports
            if report["ok"]
        }
        for table in STATE_TABLES:
            if table.name not in folders:
                folders[table.name], _ = self.day.write(
                    _unchanged_label(table), self.tables.read(table)
                )
        status_rows = [
            {"run_date": self.settings.run_date, **report} for report in self.reports
        ]
        status_df = self.day.spark.createDataFrame(
            pa.Table.from_pylist(status_rows, _STATUS_SCHEMA)
        )
        folders[STATUS], _ = self.day.write(STATUS, status_df.coalesce(1))
        self.day.publish(folders)
        log.info("published the snapshots of %s", self.settings.run_date)

    def _has_conflicts(self, table: Table) -> bool:
        """Check for conflicting keys. State table errors propagate; totals errors fail only the dependent step."""
        try:
            return find_conflicting_keys(self.tables.read(table), table).count() > 0
        except Exception as error:
            if table in STATE_TABLES:
                raise
            self.unchecked[table] = error
            return False

    def _store_update(self, step: Step) -> dict[str, Any]:
        if step.source in self.unchecked:
            raise self.unchecked[step.source]
        state = self.tables.read(step.target)
        bucket_spec = self.buckets.get(step.target)
        update = step.plan(
            bucket_spec.arrange(state) if bucket_spec else state,
            self.tables.read(step.source),
            self.settings,
        )
        observation = Observation()
        folder, written_df = self.day.write(
            step.name, update.counted_by(observation).rows(), bucket_spec
        )
        metrics = observation.get
        message = f"updated {metrics['rows_updated']} of {metrics['table_rows']} rows of {step.target.name}"
        self.tables = self.tables.with_rows(step.target, written_df, folder)
        return {"ok": True, "folder": folder, "message": message, **metrics}


def _unchanged_label(table: Table) -> str:
    return f"unchanged_{table.name}"


def _table_fingerprint(tables: Tables, table: Table) -> str:
    """Return a table's origin and fingerprint. Read errors are suppressed so that only dependent steps fail."""
    try:
        fingerprint = tables.fingerprint(table)
    except Exception:
        log.debug("no fingerprint for %s", table.name, exc_info=True)
        fingerprint = f"unknown {uuid4().hex}"
    return f"{tables.origin(table)} ({fingerprint})"


def _summarize_error(error: Exception) -> str:
    """Return the exception type and the first line of its message, without the JVM stack trace."""
    cause = getattr(error, "java_exception", None)
    message = (
        cause.toString() if cause is not None else f"{type(error).__name__}: {error}"
    )
    return message.strip().splitlines()[0]
