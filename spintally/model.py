"""Table definitions for the listening data model: names, keys and schemas."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Metric:
    """A listener engagement metric and its name in each kind of table."""

    name: str
    count_column: str
    listeners: str
    event_type: str


METRICS = (
    Metric("plays", "streams_count", "users", "play"),
    Metric("skips", "skips_count", "skipusers", "skip"),
    Metric("likes", "likes_count", "likeusers", "like"),
    Metric("dislikes", "dislikes_count", "dislikeusers", "dislike"),
    Metric("shares", "shares_count", "shareusers", "share"),
)
METRIC_NAMES = tuple(metric.name for metric in METRICS)
LISTENER_NAMES = tuple(metric.listeners for metric in METRICS)
COUNT_COLUMNS = tuple(metric.count_column for metric in METRICS)
LIFETIME_TOTALS = ("total_likes", "total_dislikes")
ROLLING_PERIODS = ("week", "month")

# Values of date_type: the time grain of a count row.
DAILY, WEEKLY, MONTHLY = "D", "W", "M"
GRAINS = (DAILY, WEEKLY, MONTHLY)

STATION_KEY = ("group_id", "station_id")
TRACK_KEY = (*STATION_KEY, "track_id")
USER_KEY = (*TRACK_KEY, "user_id")
COUNT_KEY = (*USER_KEY, "date_type", "startdate")
GROUP_TRACK_KEY = ("group_id", "track_id")
LISTENER_KEY = ("group_id", "user_id")
STATION_LISTENER_KEY = (*STATION_KEY, "user_id")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, primary key and schema."""

    name: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def counters(self, *periods: str) -> list[str]:
        """Return the counter columns for the given periods ('day', 'week', 'month'), defaulting to all periods."""
        prefixes = tuple(
            f"current_{period}_" for period in periods or ("day", *ROLLING_PERIODS)
        )
        return [column for column in self.columns if column.startswith(prefixes)]


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Build nullable fields of the given type."""
    return [StructField(name, data_type) for name in names]


def bigint_fields(*names: str) -> list[StructField]:
    """Build nullable bigint fields."""
    return fields(LongType(), *names)


def _state_table(name: str, key: tuple[str, ...], measures: Iterable[str]) -> Table:
    counters = [
        f"current_{period}_{measure}"
        for period in ("day", *ROLLING_PERIODS)
        for measure in measures
    ]
    return Table(
        name,
        key,
        StructType(
            bigint_fields(*key)
            + fields(DateType(), "stamp_date")
            + bigint_fields(*counters, *LIFETIME_TOTALS)
            + fields(DoubleType(), "wilson_score")
        ),
    )


def _totals_table(name: str, key: tuple[str, ...], *counters: str) -> Table:
    return Table(name, key, StructType(bigint_fields(*key, *counters)))


# Activity counts per listener, track and station, at daily, weekly or monthly grain.
COUNTS = Table(
    "station_track_user_counts",
    COUNT_KEY,
    StructType(
        bigint_fields(*USER_KEY)
        + fields(StringType(), "date_type")
        + fields(DateType(), "startdate")
        + bigint_fields(*COUNT_COLUMNS)
    ),
)

# User-level and track-level state tables, updated by the daily job.
USER_STATE = _state_table("station_track_user_rolling", USER_KEY, METRIC_NAMES)
TRACK_STATE = _state_table(
    "station_track_rolling", TRACK_KEY, METRIC_NAMES + LISTENER_NAMES
)

# Monthly totals across all stations, used as input for scoring.
TRACK_TOTALS = _totals_table(
    "track_rolling", GROUP_TRACK_KEY, "current_month_users", "current_month_skipusers"
)
USER_TOTALS = _totals_table(
    "track_user_rolling",
    (*GROUP_TRACK_KEY, "user_id"),
    "current_month_plays",
    "current_month_skips",
)

# Input feeds that populate and correct the counts table.
EVENTS = Table(
    "listen_events",
    ("event_id",),
    StructType(
        bigint_fields("event_id")
        + fields(TimestampType(), "received_at", "event_time")
        + bigint_fields(*USER_KEY)
        + fields(StringType(), "event_type", "client_info")
    ),
)
CHANGES = Table(
    "count_changes",
    ("change_id",),
    StructType(
        bigint_fields("change_id")
        + fields(TimestampType(), "changed_at")
        + fields(StringType(), "change_type")
        + COUNTS.schema.fields
    ),
)
EXPORT_LINES = Table(
    "count_export_lines",
    ("line_id",),
    StructType(
        bigint_fields("line_id") + fields(StringType(), "file_name", "line_text")
    ),
)

STATE_TABLES = (USER_STATE, TRACK_STATE)
ROLLING_TABLES = (*STATE_TABLES, TRACK_TOTALS, USER_TOTALS)
JOB_TABLES = (COUNTS, *ROLLING_TABLES)
ALL_TABLES = (*JOB_TABLES, EVENTS, CHANGES, EXPORT_LINES)
