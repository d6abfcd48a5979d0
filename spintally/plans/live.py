"""Lock-free state tables that a live writer and the midnight rollover update concurrently.

If both rewrote the same rows, the rollover would overwrite increments that arrive while it runs, and a
writer that stamps a row first would make the rollover skip it. Each table is therefore split into the last
published snapshot, written only by the rollover, and an append-only increment log, written only by the
live writer. Reads merge the two. A snapshot is committed together with the log offset it includes, so each
increment is counted in exactly one part at any time.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.functions.periods import date_literal, utc_date
from spintally.model import (
    COUNTS,
    LIFETIME_TOTALS,
    METRICS,
    STATE_TABLES,
    USER_STATE,
    Table,
)
from spintally.operators.events import (
    BARE_EVENT_SCHEMA,
    count_events,
    filter_valid_events,
)
from spintally.operators.rebuilds import build_missing_zero_rows
from spintally.operators.updates import Update
from spintally.plans.daily import run_rollover
from spintally.settings import RunSettings
from spintally.sources.buckets import BucketSpec
from spintally.sources.folders import Journal
from spintally.sources.incremental import DeduplicatedLog
from spintally.sources.snapshots import RunDay, SnapshotStore
from spintally.sources.stored import PartitionLayout
from spintally.sources.tables import Tables, parquet_tables


def open_increment_log(spark: SparkSession, home: str) -> DeduplicatedLog:
    """Open the log of events applied by the live writer, partitioned by event date."""
    by_event_date = PartitionLayout("event_date", lambda: utc_date("event_time"))
    return DeduplicatedLog(
        spark, f"{home}/increments", BARE_EVENT_SCHEMA, "event_id", by_event_date
    )


def increment_counters(increment_log: DeduplicatedLog, events: DataFrame) -> None:
    """Log valid events so that each counts exactly once in the day counters and totals of both tables."""
    increment_log.admit(filter_valid_events(events))


class LiveState:
    """A view of both state tables as of construction time; the writer may keep appending concurrently.

    `tables` provides the initial state before the first rollover, the totals, and any counts that do
    not come from the live writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        tables: Tables,
        user_buckets: int | None = None,
    ) -> None:
        self._published = Journal(spark, f"{home}/_journal")
        self._increments = open_increment_log(spark, home)
        self._snapshots = SnapshotStore(spark, f"{home}/snapshots", user_buckets)
        snapshot_paths = self._published.current.get("snapshots", {})
        self._tables = tables | parquet_tables(spark, snapshot_paths)
        self._buckets = self._snapshots.buckets
        if snapshot_paths and not user_buckets:
            self._buckets = {
                USER_STATE: BucketSpec.of(spark, snapshot_paths[USER_STATE.name])
            }
        self._pending = count_events(
            self._increments.since(self._published.current.get("absorbed", 0))
        )

    def read(self, table: Table, today: date) -> DataFrame:
        """Return a state table with all increments added to its totals, and `today`'s to its day counters.

        Stale day counters from another date are zeroed, whether or not the row has rolled over. Bucketed
        user rows are returned in a cloned session that shuffles only the increments.
        """
        stamped_today = f"stamp_date <=> {date_literal(today)}"
        day_counters = {
            name: F.expr(f"IF({stamped_today}, {name}, 0)")
            for name in table.counters("day")
        }
        state = self._with_pending_totals(table, today).withColumns(day_counters)
        increments = _aggregate_increments(
            self._arranged(count_events(self._increments.read([today])), table), table
        )
        updated = _apply_increments(state, increments, table, table.counters("day"))
        buckets = self._buckets.get(table)
        return buckets.kept_in_joins(updated) if buckets else updated

    def roll_over(self, settings: RunSettings) -> RunDay:
        """Merge pending increments into the totals, roll over, and commit the snapshots and offset together.

        Increments from earlier days count toward the week and month; those from the run date stay in the
        day counters, and later arrivals remain in the log until the next rollover.
        """
        offset = self._increments.position
        tables = self._tables
        closed_days = [
            settings.days_back(days) for days in range(1, settings.lookback_days)
        ]
        inputs = {
            table: self._with_pending_totals(table, settings.run_date)
            for table in STATE_TABLES
        }
        inputs |= {
            table: buckets.stored(inputs[table])
            for table, buckets in self._snapshots.buckets.items()
        }
        inputs[COUNTS] = tables.read(COUNTS).unionByName(
            count_events(self._increments.read(closed_days))
        )
        for table, df in inputs.items():
            tables = tables.amended(table, df, f"with increments up to {offset}")
        run_day = run_rollover(tables, self._snapshots, settings)
        self._published.add(
            snapshots={
                table.name: run_day.location_of(table) for table in STATE_TABLES
            },
            absorbed=offset,
        )
        return run_day

    def _with_pending_totals(self, table: Table, today: date) -> DataFrame:
        """Add pending increments to the totals. New keys are stamped yesterday so the next rollover fills them."""
        stored = self._arranged(self._tables.read(table), table)
        pending = self._arranged(self._pending, table)
        new_rows = build_missing_zero_rows(
            pending, stored, table, today - timedelta(days=1)
        )
        increments = _aggregate_increments(pending, table)
        total_cols = list(LIFETIME_TOTALS)
        return _apply_increments(
            stored.unionByName(new_rows, allowMissingColumns=True),
            increments,
            table,
            total_cols,
        )

    def _arranged(self, df: DataFrame, table: Table) -> DataFrame:
        buckets = self._buckets.get(table)
        return buckets.arrange(df) if buckets else df


def _aggregate_increments(counts: DataFrame, table: Table) -> DataFrame:
    """Aggregate counts into increments per state table key. Listener counts are only valid for a single day."""
    sums = [
        f"sum({metric.count_column}) AS current_day_{metric.name}" for metric in METRICS
    ]
    listeners = [
        f"count_if({metric.count_column} > 0) AS current_day_{metric.listeners}"
        for metric in METRICS
    ]
    totals = [
        "sum(likes_count) AS total_likes",
        "sum(dislikes_count) AS total_dislikes",
    ]
    return counts.groupBy(*table.key).agg(*map(F.expr, sums + listeners + totals))


def _apply_increments(
    state: DataFrame, increments: DataFrame, table: Table, columns: list[str]
) -> DataFrame:
    """Add increments to the given columns. A stored null is treated as 0 only when its increment is positive."""
    sums = {
        name: f"IF(gain.{name} > 0, coalesce(stored.{name}, 0) + gain.{name}, stored.{name})"
        for name in columns
    }
    joined = state.alias("stored").join(
        increments.alias("gain"), list(table.key), "left"
    )
    return Update(joined, state.columns, F.lit(True), sums).rows()
