"""Date expressions for filtering count rows by period and finding state rows that are due for rollover."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spintally.settings import RunSettings

SECONDS_PER_DAY = 86_400


def in_last_days(days: int, settings: RunSettings) -> Column:
    """Match count rows dated after the run date minus `days`. There is no upper bound, so future rows match."""
    return F.col("startdate") > settings.days_back(days)


def in_window_ending(days: int, end_date: date) -> Column:
    """Match count rows in the window of `days` days ending on `end_date`, inclusive. Later rows are excluded."""
    return F.col("startdate").between(end_date - timedelta(days=days - 1), end_date)


def in_lookback(settings: RunSettings) -> Column:
    """Match the count rows that the daily job reads. Both predicates are pushed down to files and databases."""
    return (F.col("date_type") == settings.grain) & in_last_days(
        settings.lookback_days, settings
    )


def is_due_for_rollover(settings: RunSettings) -> Column:
    """Match state rows whose `stamp_date` differs from the run date. A null `stamp_date` never matches."""
    return F.col("stamp_date") != settings.run_date


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"
