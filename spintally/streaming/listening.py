"""Streaming jobs that derive daily counters, live scores and sessions from listening events."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, StructType

from spintally.functions.columns import sum_or_zero
from spintally.functions.periods import date_literal, utc_date
from spintally.model import (
    EVENTS,
    GROUP_TRACK_KEY,
    LIFETIME_TOTALS,
    METRICS,
    STATION_LISTENER_KEY,
    TRACK_KEY,
    USER_KEY,
    USER_STATE,
    bigint_fields,
    fields,
)
from spintally.operators.events import BARE_EVENT_SCHEMA, filter_valid_events
from spintally.operators.joins import join_lookup
from spintally.operators.scoring import TRACK_SCORE, explain_scores
from spintally.operators.sessions import (
    SESSION_GAP,
    SESSION_SCHEMA,
    merge_sessions,
    build_partial_sessions,
)
from spintally.plans.ingest import BY_ARRIVAL
from spintally.plans.live import open_increment_log, increment_counters
from spintally.settings import DEFAULT_Z
from spintally.sources.incremental import (
    REVISION,
    DeduplicatedLog,
    UpsertTable,
    combine_by_aggregate,
    combine_by_latest,
)
from spintally.sources.scratch import create_scratch_folder
from spintally.sources.stored import PartitionLayout, Progress, StoredTable, hash_layout
from spintally.streaming.job import KeyedStateJob, StreamJob

_DAY_COUNTERS = USER_STATE.counters("day")
_LIVE_COUNTER_SCHEMA = StructType(
    bigint_fields(*USER_KEY, *_DAY_COUNTERS, *LIFETIME_TOTALS)
    + fields(BooleanType(), "inserted")
)

_DAY_LISTENERS = ("current_day_users", "current_day_skipusers")
_LISTENER_ACTIVITY_KEY = ("event_date", *USER_KEY)
_LISTENER_ACTIVITY_SCHEMA = StructType(
    fields(DateType(), "event_date")
    + bigint_fields(*USER_KEY)
    + fields(BooleanType(), "played", "skipped")
)
_SCORE_KEY = ("event_date", *TRACK_KEY)
_SCORE_SCHEMA = StructType(
    fields(DateType(), "event_date")
    + bigint_fields(*TRACK_KEY, *_DAY_LISTENERS)
    + fields(DoubleType(), "live_score")
)

_SESSION_DAY_SCHEMA = StructType(fields(DateType(), "day") + SESSION_SCHEMA.fields)


class LiveWriter(StreamJob):
    """Increments the counters of the `spintally.plans.live.LiveState` with the same `home`, even during rollovers."""

    feed = EVENTS

    def __init__(self, spark: SparkSession, home: str) -> None:
        super().__init__(spark, home)
        self._increments = open_increment_log(spark, home)

    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        increment_counters(self._increments, batch_df)

    def result(self) -> DataFrame:
        """Return the events applied so far."""
        return self._increments.read()


class UserLiveCounters(KeyedStateJob):
    """Maintains daily counters and lifetime totals for user rows active on one date. Use a separate `home` per date.

    Stored values seed the streaming state once, and new events increment them. Micro-batches never read the table.
    """

    feed = EVENTS

    def __init__(
        self, spark: SparkSession, home: str, users_df: DataFrame, run_date: date
    ) -> None:
        day_counter_exprs = [
            f"IF(stamp_date = {date_literal(run_date)}, {name}, 0) AS {name}"
            for name in _DAY_COUNTERS
        ]
        super().__init__(
            spark,
            home,
            users_df.selectExpr(*USER_KEY, *day_counter_exprs, *LIFETIME_TOTALS),
        )
        self._run_date = run_date
        self.counters = UpsertTable(
            spark,
            f"{home}/counters",
            _LIVE_COUNTER_SCHEMA,
            combine_by_latest(USER_KEY),
            hash_layout(USER_KEY),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = filter_valid_events(stream_df).filter(
            utc_date("event_time") == self._run_date
        )
        increment_exprs = [
            f"bigint(event_type = '{metric.event_type}') AS current_day_{metric.name}"
            for metric in METRICS
        ]
        deduplicated_df = events_df.selectExpr(
            "event_id", *USER_KEY, *increment_exprs
        ).dropDuplicates(["event_id"])
        increments_df = deduplicated_df.selectExpr(
            "*",
            "current_day_likes AS total_likes",
            "current_day_dislikes AS total_dislikes",
        )
        totals_df = (
            self.with_initial(increments_df)
            .groupBy(*USER_KEY)
            .agg(
                *[
                    sum_or_zero(name).alias(name)
                    for name in (*_DAY_COUNTERS, *LIFETIME_TOTALS)
                ],
                F.expr("count_if(event_id IS NULL) = 0 AS inserted"),
                F.count("event_id").alias("events"),
            )
        )
        return totals_df.filter("events > 0")

    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        """Upsert full rows, so replays are safe to rewrite. Spark commits its state as the micro-batch is consumed."""
        self.counters.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.counters.read()


class TrackLiveScores(StreamJob):
    """Rescores station tracks from each date's distinct listeners and skippers as events arrive.

    Updates to the per-listener played and skipped flags are idempotent, so no event IDs are stored for deduplication.
    The flags and copies of both track tables are sharded by track, and a micro-batch reads only the affected shards.
    """

    feed = EVENTS

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        tracks_df: DataFrame,
        track_totals_df: DataFrame,
        z: float = DEFAULT_Z,
    ) -> None:
        super().__init__(spark, home)
        self._inputs = (tracks_df.drop(*_DAY_LISTENERS), track_totals_df)
        self._z = z
        by_date = PartitionLayout("event_date")
        by_track = hash_layout(GROUP_TRACK_KEY, "event_date")
        self._heard = UpsertTable(
            spark,
            f"{home}/heard",
            _LISTENER_ACTIVITY_SCHEMA,
            combine_by_aggregate(_LISTENER_ACTIVITY_KEY, "bool_or({})"),
            by_track,
        )
        self.scores = UpsertTable(
            spark,
            f"{home}/scores",
            _SCORE_SCHEMA,
            combine_by_latest(_SCORE_KEY),
            by_date,
        )

    @cached_property
    def _lookups(self) -> list[StoredTable]:
        """Sharded lookup tables for tracks and track totals, materialized once per job run."""
        lookups = []
        for df in self._inputs:
            lookup = StoredTable(
                self.spark,
                create_scratch_folder(self.spark, "lookup"),
                df.schema,
                hash_layout(GROUP_TRACK_KEY),
            )
            lookup.append(df)
            lookups.append(lookup)
        return lookups

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_type = F.col("event_type")
        return (
            filter_valid_events(stream_df)
            .filter(event_type.isin("play", "skip"))
            .select(
                utc_date("event_time"),
                *USER_KEY,
                event_type == "play",
                event_type == "skip",
            )
            .toDF(*_LISTENER_ACTIVITY_SCHEMA.names)
        )

    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        self._heard.upsert(
            combine_by_aggregate(_LISTENER_ACTIVITY_KEY, "bool_or({})")(batch_df),
            progress,
        )
        activity_df = self._heard.read(self._heard.stored.partitions_of(batch_df))
        listener_counts_df = (
            join_lookup(
                activity_df,
                batch_df.select(*_SCORE_KEY).distinct(),
                _SCORE_KEY,
                "left_semi",
            )
            .groupBy(*_SCORE_KEY)
            .agg(F.count_if("played"), F.count_if("skipped"))
            .toDF(*_SCORE_KEY, *_DAY_LISTENERS)
        )
        shards = self._lookups[0].partitions_of(batch_df)
        tracks_df, totals_df = (lookup.read(shards) for lookup in self._lookups)
        scored_df = explain_scores(
            listener_counts_df.join(tracks_df, list(TRACK_KEY), "left"),
            totals_df,
            TRACK_SCORE,
            self._z,
        )
        self.scores.upsert(
            scored_df.withColumn(
                "live_score", F.expr("IF(matched, wilson_score, NULL)")
            ),
            progress,
        )

    def result(self) -> DataFrame:
        return self.scores.read()


class ListeningSessions(StreamJob):
    """Sessionizes events per listener and station. Late events extend or merge stored sessions.

    A session is stored in every daily partition it spans, so a micro-batch finds all adjacent sessions
    by reading only the partitions around its events, regardless of session length.
    """

    feed = EVENTS

    def __init__(
        self, spark: SparkSession, home: str, gap: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(spark, home)
        self._gap = gap
        self._events = DeduplicatedLog(
            spark, f"{home}/events", BARE_EVENT_SCHEMA, "event_id", BY_ARRIVAL
        )
        self._by_day = UpsertTable(
            spark,
            f"{home}/sessions",
            _SESSION_DAY_SCHEMA,
            _drop_contained_sessions,
            PartitionLayout("day"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_events(stream_df).drop("client_info")

    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        self._events.admit(batch_df)
        new_events_df = self._events.since(self._by_day.stored.progress(EVENTS.name))
        partial_sessions_df = build_partial_sessions(new_events_df, self._gap)
        if self._by_day.stored.version:
            partial_sessions_df = partial_sessions_df.unionByName(
                self._sessions_near(new_events_df)
            )
        days = _explode_dates(F.col("session_start"), F.col("session_end"))
        sessions = merge_sessions(partial_sessions_df, self._gap).withColumn(
            "day", days
        )
        self._by_day.upsert(sessions, {EVENTS.name: self._events.position})

    def result(self) -> DataFrame:
        """Return one row per session, including sessions that are still open."""
        return (
            self._by_day.read()
            .filter(F.col("day") == utc_date("session_start"))
            .drop("day")
        )

    def _sessions_near(self, events_df: DataFrame) -> DataFrame:
        event_micros = F.unix_micros("event_time")
        gap_micros = self._gap // timedelta(microseconds=1)
        days = _explode_dates(
            F.timestamp_micros(event_micros - gap_micros),
            F.timestamp_micros(event_micros + gap_micros),
        )
        stored_df = self._by_day.read(
            self._by_day.stored.partitions_of(events_df.select(days.alias("day")))
        )
        listeners_df = events_df.select(*STATION_LISTENER_KEY).distinct()
        return (
            join_lookup(stored_df, listeners_df, STATION_LISTENER_KEY, "left_semi")
            .drop("day")
            .distinct()
        )


def _explode_dates(start_time: Column, end_time: Column) -> Column:
    return F.explode(F.sequence(utc_date(start_time), utc_date(end_time)))


def _drop_contained_sessions(sessions: DataFrame) -> DataFrame:
    """Drop sessions that are fully contained in another, since a later merge has superseded them."""
    preceding_window = (
        Window.partitionBy("day", *STATION_LISTENER_KEY)
        .orderBy("session_start", F.desc("session_end"), F.desc(REVISION))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage_df = sessions.withColumn(
        "covered_until", F.max("session_end").over(preceding_window)
    )
    return coverage_df.filter(
        "covered_until IS NULL OR covered_until < session_end"
    ).drop("covered_until")
