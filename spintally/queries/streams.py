"""Queries that run a streaming job over all Parquet files in its feed and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spintally.model import TRACK_STATE, TRACK_TOTALS, USER_STATE
from spintally.queries.base import (
    SETTINGS,
    Source,
    load_tables,
    read,
    load_tables_with_bounded_splits,
)
from spintally.settings import RunSettings
from spintally.sources.scratch import create_scratch_folder
from spintally.streaming.counters import SlidingWeek, UserRollover
from spintally.streaming.feeds import (
    CountFilesLoader,
    DailyCounts,
    EventRouter,
    LatestChanges,
)
from spintally.streaming.job import StreamJob
from spintally.streaming.listening import (
    ListeningSessions,
    TrackLiveScores,
    UserLiveCounters,
)


def stream_daily_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily counts from the live feed, deduplicating events and excluding early and late ones."""
    return _run_stream_to_completion(DailyCounts, spark, source)


def stream_late_event_routing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the live feed's malformed, early and late events with a rejection reason, for later repair."""
    return _run_stream_to_completion(EventRouter, spark, source)


def stream_count_files_load(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest count files as they arrive and return the audit log of line outcomes per file."""
    return _run_stream_to_completion(CountFilesLoader, spark, source)


def stream_count_changes_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each count key in the correction feed, including deletes."""
    return _run_stream_to_completion(LatestChanges, spark, source)


def stream_user_rollover(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Refresh the user table as count rows arrive, so late data is applied before the next rollover."""
    return _run_stream_to_completion(
        UserRollover,
        spark,
        source,
        load_tables_with_bounded_splits(spark, source).read(USER_STATE),
        settings,
    )


def stream_sliding_week(spark: SparkSession, source: Source) -> DataFrame:
    """Count plays, skips and listeners per station track over a seven-day sliding window ending on each date."""
    return _run_stream_to_completion(SlidingWeek, spark, source)


def stream_user_live_counters(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Increment listeners' daily counters and lifetime totals from the run date's events, inserting new keys."""
    users = read(spark, source, USER_STATE)
    return _run_stream_to_completion(
        UserLiveCounters, spark, source, users, settings.run_date
    )


def stream_track_live_scores(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Rescore station tracks using each date's distinct listeners and skippers from the live feed."""
    tracks = read(spark, source, TRACK_STATE)
    totals = read(spark, source, TRACK_TOTALS)
    return _run_stream_to_completion(
        TrackLiveScores, spark, source, tracks, totals, settings.z
    )


def stream_listening_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize listening events per station, reporting session length and whether sessions end on a skip."""
    return _run_stream_to_completion(ListeningSessions, spark, source)


def _run_stream_to_completion(
    kind: type[StreamJob], spark: SparkSession, source: Source, *arguments: object
) -> DataFrame:
    job = kind(spark, create_scratch_folder(spark, "stream"), *arguments)
    job.drain(load_tables(spark, source).origin(job.feed))
    return job.result()
