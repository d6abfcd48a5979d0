"""Queries that load and correct the counts table. Ingestion is idempotent across runs with the same `home`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spintally.functions.periods import in_lookback
from spintally.model import CHANGES, COUNTS, EVENTS, EXPORT_LINES
from spintally.plans.ingest import (
    ChangeIngestor,
    EventIngestor,
    LineIngestor,
    add_events,
    merge_changes,
)
from spintally.queries.base import SETTINGS, Source, Workspace, read
from spintally.session import run_in_parallel
from spintally.settings import RunSettings
from spintally.sources.stored import open_counts_table


def count_files_load(
    spark: SparkSession, source: Source, home: str | None = None
) -> DataFrame:
    """Load the delivered files, and return their valid lines as typed count rows."""
    return _load_files(spark, Workspace(spark, source, home)).loaded.read()


def count_files_quarantine(
    spark: SparkSession, source: Source, home: str | None = None
) -> DataFrame:
    """Load the delivered files, and return each rejected line with its first error, for the sender to fix."""
    return _load_files(spark, Workspace(spark, source, home)).quarantine.read()


def counts_lookback_extract(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
) -> DataFrame:
    """Write the counts partitioned by day, and read back only the daily job's lookback window.

    Matching partitions in `home` are overwritten; the others are preserved.
    """
    counts = open_counts_table(
        spark, Workspace(spark, source, home).folder(COUNTS.name)
    )
    counts.overwrite_partitions(read(spark, source, COUNTS))
    return counts.read().filter(in_lookback(settings))


def count_changes_merge(
    spark: SparkSession, source: Source, home: str | None = None
) -> DataFrame:
    """Merge the corrections into a stored copy of the counts, and return the whole table."""
    work = Workspace(spark, source, home)
    ingestor = ChangeIngestor(spark, work.folder("changes"))
    counts, _ = run_in_parallel(
        spark,
        lambda: work.updatable(COUNTS),
        lambda: ingestor.admit(work.read(CHANGES)),
    )
    merge_changes(counts, ingestor)
    return counts.read()


def events_into_daily_counts(
    spark: SparkSession, source: Source, home: str | None = None
) -> DataFrame:
    """Add the player events to a stored copy of the counts, and return the affected daily rows."""
    work = Workspace(spark, source, home)
    ingestor = EventIngestor(spark, work.folder("events"))
    return add_events(work.updatable(COUNTS), ingestor, work.read(EVENTS)).drop(
        "date_type"
    )


def _load_files(spark: SparkSession, work: Workspace) -> LineIngestor:
    ingestor = LineIngestor(spark, work.folder("lines"))
    ingestor.admit(work.read(EXPORT_LINES))
    return ingestor
