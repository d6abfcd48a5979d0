"""Queries that repair, rebuild and compact the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spintally.model import (
    CHANGES,
    COUNTS,
    EVENTS,
    TRACK_STATE,
    TRACK_TOTALS,
    USER_STATE,
    USER_TOTALS,
)
from spintally.operators.rebuilds import (
    track_counters_from_counts,
    track_totals_from_user_totals,
    user_totals_from_counts,
)
from spintally.plans import maintenance
from spintally.plans.retention import erase_inactive_listeners
from spintally.queries.base import (
    SETTINGS,
    Source,
    Workspace,
    load_tables_with_bounded_splits,
)
from spintally.settings import RunSettings
from spintally.sources.stored import StoredTable


def late_changes_restatement(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
) -> DataFrame:
    """Restate the week and month counters of only the user rows affected by late corrections."""
    work = Workspace(spark, source, home)
    return maintenance.restate_late_changes(
        work.updatable(USER_STATE), work.read(COUNTS), work.read(CHANGES), settings
    )


def new_user_rows_insert(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
) -> DataFrame:
    """Insert user rows for keys with recent counts but no row, which the daily job would never pick up."""
    work = Workspace(spark, source, home)
    return maintenance.insert_missing_user_rows(
        work.updatable(USER_STATE), work.read(COUNTS), settings
    )


def new_track_rows_insert(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
) -> DataFrame:
    """Insert missing track rows for station tracks that have user rows and would otherwise never be ranked."""
    work = Workspace(spark, source, home)
    return maintenance.insert_missing_track_rows(
        work.updatable(TRACK_STATE), work.read(USER_STATE), settings
    )


def stuck_user_rows_release(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
) -> DataFrame:
    """Recompute the user rows that the rollover always skips: stale rows and those with a null stamp date."""
    work = Workspace(spark, source, home)
    return maintenance.repair_stuck_rows(
        work.updatable(USER_STATE), work.read(COUNTS), settings
    )


def dormant_user_rows_archive(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
) -> DataFrame:
    """Archive user rows with no recent activity and no lifetime likes or dislikes, and return the archived rows."""
    work = Workspace(spark, source, home)
    users = work.updatable(USER_STATE)
    archive = StoredTable(spark, work.folder("archive"), users.schema)
    return maintenance.archive_dormant_rows(users, archive, work.read(COUNTS), settings)


def inactive_listener_erasure(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
    retention_days: int = 60,
) -> DataFrame:
    """Erase listeners past the retention period from the three listener tables, and return the counts."""
    work = Workspace(spark, source, home)
    counts, *user_tables = (
        work.updatable(table) for table in (COUNTS, USER_STATE, USER_TOTALS)
    )
    erase_inactive_listeners(
        counts, user_tables, work.read(EVENTS), settings, retention_days
    )
    return counts.read()


def counts_monthly_compaction(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
) -> DataFrame:
    """Compact the calendar months before the lookback window into monthly rows, and return those rows."""
    return maintenance.compact_months(
        Workspace(spark, source, home).updatable(COUNTS), settings
    )


def track_user_rolling_refresh(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
) -> DataFrame:
    """Refresh each listener's monthly plays and skips per track, which feed the user scores."""
    work = Workspace(spark, source, home)
    new_totals = user_totals_from_counts(work.read(COUNTS), settings)
    return maintenance.refresh_totals(
        work.updatable(USER_TOTALS), new_totals, USER_TOTALS
    )


def track_rolling_refresh(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
) -> DataFrame:
    """Refresh each track's distinct monthly listeners and skippers, which feed the track scores."""
    work = Workspace(spark, source, home)
    new_totals = track_totals_from_user_totals(
        user_totals_from_counts(work.read(COUNTS), settings)
    )
    return maintenance.refresh_totals(
        work.updatable(TRACK_TOTALS), new_totals, TRACK_TOTALS
    )


def lifetime_totals_rebuild(
    spark: SparkSession, source: Source, home: str | None = None
) -> DataFrame:
    """Recompute and overwrite every track row's lifetime likes and dislikes from the full history."""
    work = Workspace(spark, source, home)
    return maintenance.correct_lifetime_totals(
        work.updatable(TRACK_STATE), work.read(COUNTS), TRACK_STATE
    )


def user_lifetime_totals_rebuild(
    spark: SparkSession, source: Source, home: str | None = None
) -> DataFrame:
    """Recompute every user row's lifetime likes and dislikes; rows with a null or negative total get no score."""
    work = Workspace(spark, source, home)
    return maintenance.correct_lifetime_totals(
        work.updatable(USER_STATE), work.read(COUNTS), USER_STATE
    )


def track_state_rebuild(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
) -> DataFrame:
    """Rebuild the week and month counters of all track rows from the counts alone, as a dated snapshot."""
    work = Workspace(spark, source, home)
    rebuilt = track_counters_from_counts(work.read(COUNTS), settings)
    return maintenance.publish_for_date(
        rebuilt, work.folder("rebuilt_tracks"), settings.run_date
    )


def track_history_backfill(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
) -> DataFrame:
    """Backfill each station track's rolling counters for every date in the month ending on the run date."""
    work = Workspace(spark, load_tables_with_bounded_splits(spark, source), home)
    history = maintenance.open_history_table(spark, work.folder("track_history"))
    start_date = settings.days_back(settings.month_days - 1)
    return maintenance.backfill_history(
        history, work.read(COUNTS), start_date, settings
    )
