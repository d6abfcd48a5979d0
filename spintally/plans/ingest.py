"""Ingest the three feeds into the counts table: delivered files, player events and corrections.

Each job is idempotent: rerunning it on the same input, even after an interruption at any point, adds no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from spintally.functions.periods import utc_date
from spintally.model import CHANGES, COUNT_KEY, COUNTS, EVENTS, bigint_fields, fields
from spintally.operators.changes import apply_changes, winning_changes
from spintally.operators.count_lines import (
    get_valid_lines,
    parse_lines,
    get_rejected_lines,
)
from spintally.operators.events import add_stored_counts, content_fault, count_events
from spintally.operators.joins import join_salted
from spintally.session import run_in_parallel
from spintally.sources.incremental import DeduplicatedLog
from spintally.sources.scratch import materialize
from spintally.sources.stored import BY_STARTDATE, PartitionLayout, StoredTable

BY_ARRIVAL = PartitionLayout("received_date", lambda: utc_date("received_at"))

_LOADED_LINES = StructType(bigint_fields("line_id") + COUNTS.schema.fields)
_REJECTED_LINES = StructType(
    bigint_fields("line_id") + fields(StringType(), "file_name", "reason", "line_text")
)
_REJECTED_EVENTS = StructType(EVENTS.schema.fields + fields(StringType(), "reason"))


class LineIngestor:
    """Deduplicate and store file lines: valid ones as count rows partitioned by day, rejected ones by reason."""

    def __init__(self, spark: SparkSession, home: str) -> None:
        self._spark = spark
        self.loaded = DeduplicatedLog(
            spark, f"{home}/loaded", _LOADED_LINES, "line_id", BY_STARTDATE
        )
        self.quarantine = DeduplicatedLog(
            spark,
            f"{home}/quarantine",
            _REJECTED_LINES,
            "line_id",
            PartitionLayout("reason"),
        )

    def admit(self, lines: DataFrame) -> None:
        parsed = parse_lines(lines)
        run_in_parallel(
            self._spark,
            lambda: self.loaded.admit(get_valid_lines(parsed)),
            lambda: self.quarantine.admit(get_rejected_lines(parsed)),
        )


class EventIngestor:
    """Deduplicate and store full player events, quarantining invalid ones with the reason from `validator`."""

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        validator: Callable[[], Column] = content_fault,
    ) -> None:
        self._spark, self._fault = spark, validator
        self.accepted = DeduplicatedLog(
            spark, f"{home}/accepted", EVENTS.schema, "event_id", BY_ARRIVAL
        )
        self.quarantine = DeduplicatedLog(
            spark, f"{home}/quarantine", _REJECTED_EVENTS, "event_id", BY_ARRIVAL
        )

    def admit(self, events: DataFrame) -> None:
        validated = events.withColumn("reason", self._fault())
        run_in_parallel(
            self._spark,
            lambda: self.accepted.admit(validated.filter("reason IS NULL")),
            lambda: self.quarantine.admit(validated.filter("reason IS NOT NULL")),
        )


class ChangeIngestor:
    """Store the latest change per key from each batch, partitioned by the day it corrects.

    Deletes are kept as tombstones, so an older change that arrives in a later batch has no effect.
    """

    def __init__(self, spark: SparkSession, home: str) -> None:
        self.log = DeduplicatedLog(
            spark, home, CHANGES.schema, "change_id", BY_STARTDATE
        )

    def admit(self, changes: DataFrame) -> None:
        self.log.admit(winning_changes(changes))

    def deciding_since(self, position: int) -> tuple[DataFrame, set[str]]:
        """Return non-superseded changes ingested after `position` and their partitions. No other partition is read."""
        partitions = self.log.stored.partitions_written_after(position)
        candidates = self.log.read(partitions)
        if self.log.position == 1:
            return candidates, partitions
        return (
            winning_changes(candidates).join(
                self.log.since(position), "change_id", "left_semi"
            ),
            partitions,
        )


def merge_changes(counts: StoredTable, ingestor: ChangeIngestor) -> None:
    """Apply newly ingested corrections in a single commit, rewriting only the affected date partitions."""
    changes, partitions = ingestor.deciding_since(counts.progress(CHANGES.name))
    counts.replace(
        partitions,
        apply_changes(counts.read(partitions), changes),
        {CHANGES.name: ingestor.log.position},
    )


def add_events(
    counts: StoredTable, ingestor: EventIngestor, events: DataFrame
) -> DataFrame:
    """Add new events to the daily counts for their keys, rewriting only the affected date partitions.

    Returns the upserted rows with an `inserted` flag.
    """
    ingestor.admit(events)
    increments = count_events(ingestor.accepted.since(counts.progress(EVENTS.name)))
    partitions = counts.partitions_of(increments)
    existing = counts.read(partitions)
    upserted = materialize(add_stored_counts(increments, existing), "touched")
    unchanged = join_salted(
        existing, upserted.select(*COUNT_KEY), COUNT_KEY, "left_anti"
    )
    counts.replace(
        partitions,
        unchanged.unionByName(upserted.drop("inserted")),
        {EVENTS.name: ingestor.accepted.position},
    )
    return upserted
