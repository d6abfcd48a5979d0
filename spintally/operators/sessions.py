"""Sessionize events per listener and station using an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType, TimestampType

from spintally.model import STATION_LISTENER_KEY, bigint_fields, fields

# Inactivity of at least this duration ends a session.
SESSION_GAP = timedelta(minutes=30)

SESSION_SCHEMA = StructType(
    bigint_fields(*STATION_LISTENER_KEY)
    + fields(TimestampType(), "session_start", "session_end")
    + bigint_fields("plays", "skips")
    + fields(BooleanType(), "ended_on_skip")
)


def build_partial_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate events per listener and station into tumbling windows of length `gap`.

    Events in the same window always belong to the same session. Aggregating before the shuffle leaves
    at most 48 rows per key and day with the default gap, even for the busiest account.
    """
    single_event_sessions = events.selectExpr(
        *STATION_LISTENER_KEY,
        "event_time AS session_start",
        "event_time AS session_end",
        "IF(event_type = 'play', 1L, 0L) AS plays",
        "IF(event_type = 'skip', 1L, 0L) AS skips",
        "event_type = 'skip' AS ended_on_skip",
        f"floor(unix_seconds(event_time) / {gap // timedelta(seconds=1)}) AS part",
    )
    return _aggregate_sessions(single_event_sessions)


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge partial and existing sessions that overlap or are less than `gap` apart.

    Spark's `session_window` is unsuitable because it also merges events that are exactly `gap` apart.
    """
    window = Window.partitionBy(*STATION_LISTENER_KEY).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("session_start") - F.unix_micros(max_previous_end)
    flagged = partial_sessions.withColumn(
        "after_gap", idle_micros >= gap // timedelta(microseconds=1)
    )
    return _aggregate_sessions(
        flagged.withColumn("part", F.count_if("after_gap").over(window))
    )


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    return (
        partial_sessions.groupBy(*STATION_LISTENER_KEY, "part")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("plays").alias("plays"),
            F.sum("skips").alias("skips"),
            F.expr(
                "max(IF(ended_on_skip, session_end, NULL)) <=> max(session_end) AS ended_on_skip"
            ),
        )
        .drop("part")
    )
