"""Validate player events and aggregate them into daily counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spintally.functions.columns import all_not_null, sum_or_zero
from spintally.functions.periods import utc_date
from spintally.model import COUNT_COLUMNS, COUNT_KEY, DAILY, EVENTS, METRICS, USER_KEY

# How far event time may lag or lead the server's receive time for an event to be included in live counts.
MAX_DELAY = timedelta(hours=48)
MAX_CLOCK_LEAD = timedelta(minutes=5)

# Event schema without the free-text client_info field, which can be large and is not needed for counting.
BARE_EVENT_SCHEMA = StructType(
    [field for field in EVENTS.schema if field.name != "client_info"]
)


def content_fault() -> Column:
    """Return an event's content validation error ('missing_field' or 'other_type'), or null if it is valid."""
    is_counted_type = F.col("event_type").isin(
        *[metric.event_type for metric in METRICS]
    )
    return F.when(~all_not_null([*USER_KEY, "event_time"]), "missing_field").when(
        ~F.coalesce(is_counted_type, F.lit(False)), "other_type"
    )


def live_fault(
    max_delay: timedelta = MAX_DELAY, max_lead: timedelta = MAX_CLOCK_LEAD
) -> Column:
    """Return the content error if any, else 'clock_ahead' or 'late', or null if the event can be counted live.

    Lateness is measured against the event's own arrival time rather than a watermark, so the result
    does not depend on which events arrived before it.
    """
    microsecond = timedelta(microseconds=1)
    lead_micros = F.unix_micros("event_time") - F.unix_micros("received_at")
    timing_error = F.when(lead_micros > max_lead // microsecond, "clock_ahead").when(
        lead_micros < -max_delay // microsecond, "late"
    )
    return F.coalesce(content_fault(), timing_error)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return events that pass content validation, without deduplicating them. Supports streaming input."""
    return events.filter(content_fault().isNull())


def count_events(events: DataFrame) -> DataFrame:
    """Aggregate events into daily counts by UTC event date. Expects valid, deduplicated events."""
    count_exprs = [
        f"count_if(event_type = '{metric.event_type}') AS {metric.count_column}"
        for metric in METRICS
    ]
    dated_events = events.withColumns(
        {"date_type": F.lit(DAILY), "startdate": utc_date("event_time")}
    )
    return dated_events.groupBy(*COUNT_KEY).agg(*map(F.expr, count_exprs))


def add_stored_counts(increments: DataFrame, stored_counts: DataFrame) -> DataFrame:
    """Add the stored counts to each key in `increments`. `inserted` is true for keys with no stored rows."""
    combined = increments.withColumn("is_new", F.lit(True)).unionByName(
        stored_counts.withColumn("is_new", F.lit(False))
    )
    sum_exprs = [sum_or_zero(column).alias(column) for column in COUNT_COLUMNS]
    return (
        combined.groupBy(*COUNT_KEY)
        .agg(
            *sum_exprs,
            F.bool_and("is_new").alias("inserted"),
            F.bool_or("is_new").alias("is_touched"),
        )
        .filter("is_touched")
        .drop("is_touched")
    )
