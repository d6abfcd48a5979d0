"""Streaming jobs that ingest the raw feeds: player events, delivered files and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructType

from spintally.functions.periods import utc_date
from spintally.model import (
    CHANGES,
    COUNT_COLUMNS,
    COUNT_KEY,
    COUNTS,
    EVENTS,
    EXPORT_LINES,
    bigint_fields,
    fields,
)
from spintally.operators.changes import DELETE, winning_changes
from spintally.operators.count_lines import summarize_file_loads, parse_lines
from spintally.operators.events import count_events, live_fault
from spintally.plans.ingest import EventIngestor, LineIngestor
from spintally.session import run_in_parallel
from spintally.sources.incremental import (
    DeduplicatedLog,
    UpsertTable,
    combine_by_aggregate,
)
from spintally.sources.stored import BY_STARTDATE, Progress, hash_layout
from spintally.streaming.job import StreamJob

_VERDICT_SCHEMA = StructType(
    bigint_fields("line_id")
    + fields(StringType(), "file_name", "verdict")
    + fields(DateType(), "startdate")
)
_LEDGER_SCHEMA = StructType(
    fields(StringType(), "file_name")
    + bigint_fields("line_count", "skipped_lines", "loaded_lines", "rejected_lines")
    + fields(DateType(), "first_date", "last_date")
)


class EventRouter(StreamJob):
    """Splits the live feed into accepted events and a quarantine table of malformed, early and late events."""

    feed = EVENTS

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self.events = EventIngestor(spark, f"{home}/events", live_fault)

    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        self.events.admit(batch_df)

    def result(self) -> DataFrame:
        """Return the quarantined events with the columns needed for repair."""
        event_date = utc_date("event_time").alias("event_date")
        return self.events.quarantine.read().select(
            "event_id", "reason", event_date, "client_info"
        )


class DailyCounts(EventRouter):
    """Routes the live feed and aggregates accepted events into a daily counts table."""

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self.counts = UpsertTable(
            spark,
            f"{home}/counts",
            COUNTS.schema,
            combine_by_aggregate(COUNT_KEY, "sum({})"),
            BY_STARTDATE,
        )

    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        super().apply(batch_df, progress)
        accepted_log = self.events.accepted
        new_events_df = accepted_log.since(self.counts.stored.progress(EVENTS.name))
        self.counts.upsert(
            count_events(new_events_df), {EVENTS.name: accepted_log.position}
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class CountFilesLoader(StreamJob):
    """Ingests delivered lines as they arrive and maintains a ledger of load statistics per file."""

    feed = EXPORT_LINES

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self.lines = LineIngestor(spark, f"{home}/lines")
        self._verdicts = DeduplicatedLog(
            spark,
            f"{home}/verdicts",
            _VERDICT_SCHEMA,
            "line_id",
            hash_layout(["file_name"]),
        )
        aggregate_by_file = combine_by_aggregate(
            ["file_name"], "sum({})", first_date="min({})", last_date="max({})"
        )
        self.ledger = UpsertTable(
            spark, f"{home}/ledger", _LEDGER_SCHEMA, aggregate_by_file
        )

    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        run_in_parallel(
            self.spark,
            lambda: self.lines.admit(batch_df),
            lambda: self._verdicts.admit(parse_lines(batch_df)),
        )
        new_lines_df = self._verdicts.since(
            self.ledger.stored.progress(EXPORT_LINES.name)
        )
        self.ledger.upsert(
            summarize_file_loads(new_lines_df),
            {EXPORT_LINES.name: self._verdicts.position},
        )

    def result(self) -> DataFrame:
        return self.ledger.read()


class LatestChanges(StreamJob):
    """Keeps the latest change per count key. Deletes remain as tombstones, so older upserts cannot restore a key."""

    feed = CHANGES

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self.winners = UpsertTable(
            spark, f"{home}/changes", CHANGES.schema, winning_changes, BY_STARTDATE
        )

    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        self.winners.upsert(winning_changes(batch_df), progress)

    def result(self) -> DataFrame:
        """Return the latest record for each count key, with its change ID and a deleted flag."""
        is_deleted = f"change_type = '{DELETE}'"
        count_exprs = [
            f"IF({is_deleted}, NULL, {name}) AS {name}" for name in COUNT_COLUMNS
        ]
        return self.winners.read().selectExpr(
            *COUNT_KEY, *count_exprs, "change_id", f"{is_deleted} AS deleted"
        )
