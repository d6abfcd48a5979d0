"""Apply count corrections: upserts and deletes that may arrive duplicated and out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import sum_or_zero
from spintally.functions.periods import in_last_days
from spintally.model import CHANGES, COUNT_COLUMNS, COUNT_KEY, COUNTS, USER_KEY
from spintally.operators.joins import broadcast_join_if_small, join_salted, join_sieved
from spintally.operators.rollover import period_sums, with_period_flags
from spintally.settings import RunSettings

UPSERT, DELETE = "upsert", "delete"


def winning_changes(changes: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each count key, breaking ties by the highest change_id."""
    payload = F.struct(
        *[column for column in CHANGES.columns if column not in COUNT_KEY]
    )
    return (
        changes.filter(F.col("change_type").isin(UPSERT, DELETE))
        .groupBy(*COUNT_KEY)
        .agg(F.max_by(payload, F.struct("changed_at", "change_id")).alias("winner"))
        .select(*COUNT_KEY, "winner.*")
    )


def apply_changes(counts: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Drop all count rows with a changed key, then add one row for each upsert in `latest_changes`."""
    upserts = latest_changes.filter(F.col("change_type") == UPSERT).select(
        *COUNTS.columns
    )
    bloom_join = partial(join_sieved, join=join_salted)
    unchanged = broadcast_join_if_small(
        counts,
        latest_changes.select(*COUNT_KEY),
        COUNT_KEY,
        "left_anti",
        otherwise=bloom_join,
    )
    return unchanged.unionByName(upserts)


def restate_counters(
    counts: DataFrame, changes: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return corrected week and month counters, plus month_plays_delta, for keys changed within the month."""
    in_month = (F.col("date_type") == settings.grain) & in_last_days(
        settings.month_days, settings
    )
    latest_changes = winning_changes(changes.filter(in_month))
    existing_counts = join_salted(
        counts.filter(in_month),
        latest_changes.select(*USER_KEY).distinct(),
        USER_KEY,
        "left_semi",
    )
    corrected_sums = [
        F.expr(
            f"IF(count(change_type) = 0, sum({name}), sum(IF(change_type = '{UPSERT}', {name}, 0))) AS {name}"
        )
        for name in COUNT_COLUMNS
    ]
    corrected_counts = (
        existing_counts.unionByName(latest_changes, allowMissingColumns=True)
        .groupBy(*COUNT_KEY)
        .agg(
            *corrected_sums,
            sum_or_zero("streams_count", "change_type IS NULL").alias("plays_before"),
        )
    )
    plays_delta = (sum_or_zero("streams_count") - F.sum("plays_before")).alias(
        "month_plays_delta"
    )
    return (
        with_period_flags(corrected_counts, settings)
        .groupBy(*USER_KEY)
        .agg(*period_sums(nulls_as_zero=True), plays_delta)
    )
