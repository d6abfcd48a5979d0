"""Bucket the daily job's large inputs once, matching the user table, for workloads that join them repeatedly."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import all_not_null
from spintally.functions.periods import in_lookback
from spintally.model import (
    COUNT_COLUMNS,
    COUNT_KEY,
    COUNTS,
    USER_KEY,
    USER_STATE,
    USER_TOTALS,
)
from spintally.operators.keys import deduplicate_by_key
from spintally.settings import RunSettings
from spintally.sources.buckets import BucketSpec
from spintally.sources.tables import Tables


def with_bucketed_users(buckets: BucketSpec, tables: Tables) -> Tables:
    """Return `tables` with user state and user totals written to buckets lazily, on first read."""
    return tables.rearranged(USER_STATE, buckets.stored).rearranged(
        USER_TOTALS, partial(_bucket_totals, buckets)
    )


def with_bucketed_inputs(
    buckets: BucketSpec, tables: Tables, settings: RunSettings
) -> Tables:
    """Like `with_bucketed_users`, but also bucket the counts needed by runs on or after the run date."""
    return with_bucketed_users(buckets, tables).rearranged(
        COUNTS, partial(_bucket_counts, buckets, settings)
    )


def _bucket_totals(buckets: BucketSpec, totals: DataFrame) -> DataFrame:
    """Deduplicate and bucket totals. If rows conflict, return the input unchanged so a run can quarantine them."""
    if buckets.hold(totals):
        return totals
    deduplicated = buckets.stored(deduplicate_by_key(totals, USER_TOTALS))
    return (
        totals
        if deduplicated.filter("conflicting").count()
        else deduplicated.drop("conflicting")
    )


def _bucket_counts(
    buckets: BucketSpec, settings: RunSettings, counts: DataFrame
) -> DataFrame:
    """Bucket the counts in the lookback window, pre-aggregating so that duplicate keys cannot skew a bucket."""
    if buckets.hold(counts):
        return counts
    recent = counts.filter(in_lookback(settings) & all_not_null(USER_KEY))
    return buckets.stored(
        recent.groupBy(*COUNT_KEY).agg(
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
        )
    )
