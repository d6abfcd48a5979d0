"""Approximate distinct listener counts from HyperLogLog sketches, mergeable over any date range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructType

from spintally.functions.periods import in_last_days
from spintally.model import GROUP_TRACK_KEY, STATION_KEY, bigint_fields, fields
from spintally.operators.activity import get_daily_activity
from spintally.settings import RunSettings
from spintally.sources.stored import BY_STARTDATE, StoredTable

# 2^13 buckets: at most 8 KiB per sketch and a standard error of 1.2%. Counts are exact at low cardinality.
HLL_PRECISION = 13


def build_daily_sketches(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute total plays and a bounded-size HLL sketch of listeners for each key and day with plays."""
    return (
        get_daily_activity(counts)
        .filter("plays > 0")
        .groupBy(*key, "startdate")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_agg("user_id", HLL_PRECISION).alias("listeners"),
        )
    )


def get_track_sketch_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the table of sketches per group and track, partitioned by date so each day is computed once."""
    columns = (
        bigint_fields(*GROUP_TRACK_KEY, "plays")
        + fields(DateType(), "startdate")
        + fields(BinaryType(), "listeners")
    )
    return StoredTable(spark, location, StructType(columns), BY_STARTDATE)


def estimate_track_reach(sketches: DataFrame, settings: RunSettings) -> DataFrame:
    """Return each track's exact monthly plays and estimated weekly and monthly listeners."""
    return (
        sketches.filter(in_last_days(settings.month_days, settings))
        .groupBy(*GROUP_TRACK_KEY)
        .agg(
            F.sum("plays").alias("month_plays"),
            _estimate_listeners(
                F.when(in_last_days(settings.week_days, settings), F.col("listeners"))
            ).alias("week_users"),
            _estimate_listeners(F.col("listeners")).alias("month_users"),
        )
    )


def estimate_station_reach_by_day(
    counts: DataFrame, start_date: date, settings: RunSettings
) -> DataFrame:
    """Return rolling monthly plays and estimated listeners per station and day, from `start_date` to the run date."""
    offset_days = settings.month_days - 1
    end_date = settings.run_date
    counts_in_range = counts.filter(
        F.col("startdate").between(start_date - timedelta(days=offset_days), end_date)
    )
    as_of_dates = F.sequence(
        F.greatest("startdate", F.lit(start_date)),
        F.least(F.date_add("startdate", offset_days), F.lit(end_date)),
    )
    return (
        build_daily_sketches(counts_in_range, STATION_KEY)
        .withColumn("as_of", F.explode(as_of_dates))
        .groupBy(*STATION_KEY, "as_of")
        .agg(
            F.sum("plays").alias("month_plays"),
            _estimate_listeners(F.col("listeners")).alias("month_users"),
        )
    )


def _estimate_listeners(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0))
