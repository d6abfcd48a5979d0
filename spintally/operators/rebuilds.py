"""Rebuild the daily job's inputs from the counts table: state rows, totals and monthly rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import all_not_null, sum_or_zero
from spintally.functions.periods import date_literal, in_last_days, in_lookback
from spintally.model import (
    COUNT_COLUMNS,
    COUNT_KEY,
    DAILY,
    LIFETIME_TOTALS,
    MONTHLY,
    ROLLING_PERIODS,
    TRACK_KEY,
    TRACK_STATE,
    TRACK_TOTALS,
    USER_KEY,
    USER_STATE,
    USER_TOTALS,
    Table,
)
from spintally.operators.activity import filter_complete_rows
from spintally.operators.rollover import (
    period_sums,
    sum_counts,
    sum_user_rows,
    with_period_flags,
)
from spintally.settings import RunSettings


def active_keys(counts: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the distinct non-null user keys that have a count row in the lookback window."""
    return (
        counts.filter(in_lookback(settings) & all_not_null(USER_KEY))
        .select(*USER_KEY)
        .distinct()
    )


def to_state_rows(df: DataFrame, table: Table, stamp_date: date) -> DataFrame:
    """Conform `df` to a state table's schema, filling missing columns with `stamp_date`, a null score or 0."""
    column_exprs = {
        "stamp_date": date_literal(stamp_date),
        "wilson_score": "CAST(NULL AS double)",
    }
    column_exprs |= {name: name for name in df.columns}
    return df.selectExpr(
        *[f"{column_exprs.get(name, '0L')} AS {name}" for name in table.columns]
    )


def build_missing_zero_rows(
    keys: DataFrame, state: DataFrame, table: Table, stamp_date: date
) -> DataFrame:
    """Build a zero-filled row for each key missing from the state table."""
    return to_state_rows(
        keys.select(*table.key).distinct().join(state, list(table.key), "left_anti"),
        table,
        stamp_date,
    )


def build_missing_user_rows(
    users: DataFrame, counts: DataFrame, settings: RunSettings
) -> DataFrame:
    """Build up-to-date user rows for keys with recent counts but no state row. A refresh never inserts these."""
    sums = (
        with_period_flags(filter_complete_rows(counts, settings.grain), settings)
        .groupBy(*USER_KEY)
        .agg(
            *period_sums(nulls_as_zero=True),
            *_lifetime_sums(),
            F.max("startdate").alias("startdate"),
        )
        .filter(in_last_days(settings.lookback_days, settings))
    )
    return to_state_rows(
        sums.join(users, list(USER_KEY), "left_anti"), USER_STATE, settings.run_date
    )


def build_missing_track_rows(
    tracks: DataFrame, users: DataFrame, settings: RunSettings
) -> DataFrame:
    """Build rows for station tracks that have user rows but no track row, and so are never ranked.

    The new rows aggregate their user rows and are stamped with the previous day, so the next rollover picks them up.
    """
    lifetime_aggs = [sum_or_zero(name).alias(name) for name in LIFETIME_TOTALS]
    missing_tracks = sum_user_rows(users, *lifetime_aggs).join(
        tracks, list(TRACK_KEY), "left_anti"
    )
    return to_state_rows(missing_tracks.fillna(0), TRACK_STATE, settings.days_back(1))


def recompute_stuck_user_rows(
    users: DataFrame, counts: DataFrame, settings: RunSettings
) -> DataFrame:
    """Recompute the stamp date and counters of user rows that a rollover cannot fix, adding a `reason` column.

    'no_stamp': a row with a null stamp date is never due. 'frozen': a row stamped before the run date with no
    count row in the lookback window keeps its non-zero counters indefinitely, which inflates its track row.
    """
    sums = sum_counts(counts, settings, F.count("*").alias("count_rows")).alias("fresh")
    is_all_zero = F.expr(
        " AND ".join(f"stored.{name} <=> 0" for name in USER_STATE.counters())
    )
    is_frozen = (
        (F.col("stamp_date") < settings.run_date)
        & F.col("count_rows").isNull()
        & ~is_all_zero
    )
    return (
        users.alias("stored")
        .join(sums, list(USER_KEY), "left")
        .withColumn(
            "reason",
            F.when(F.col("stamp_date").isNull(), "no_stamp").when(is_frozen, "frozen"),
        )
        .filter("reason IS NOT NULL")
        .selectExpr(
            *USER_KEY,
            f"{date_literal(settings.run_date)} AS stamp_date",
            *[f"0L AS {name}" for name in USER_STATE.counters("day")],
            *[
                f"coalesce(fresh.{name}, 0) AS {name}"
                for name in USER_STATE.counters(*ROLLING_PERIODS)
            ],
            "reason",
        )
    )


def find_dormant_user_rows(
    users: DataFrame, counts: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return stale or unstamped user rows with no likes, no dislikes and no count row in the lookback window."""
    is_stale = F.col("stamp_date").isNull() | (F.col("stamp_date") < settings.run_date)
    without_reactions = users.filter(is_stale).filter(
        "total_likes = 0 AND total_dislikes = 0"
    )
    return without_reactions.join(
        active_keys(counts, settings), list(USER_KEY), "left_anti"
    )


def track_counters_from_counts(counts: DataFrame, settings: RunSettings) -> DataFrame:
    """Compute week and month counters for each station track in the lookback window, without reading state."""
    recent_counts = with_period_flags(
        counts.filter(in_lookback(settings) & all_not_null(USER_KEY)), settings
    )
    tracks = sum_user_rows(
        recent_counts.groupBy(*USER_KEY).agg(*period_sums(nulls_as_zero=True))
    )
    stamp_date = F.lit(settings.run_date).alias("stamp_date")
    return tracks.select(
        *TRACK_KEY, stamp_date, *TRACK_STATE.counters(*ROLLING_PERIODS)
    )


def user_totals_from_counts(counts: DataFrame, settings: RunSettings) -> DataFrame:
    """Sum plays and skips per listener and track over the rolling month, across all stations."""
    month_counts = filter_complete_rows(counts, settings.grain).filter(
        in_last_days(settings.month_days, settings)
    )
    return month_counts.groupBy(*USER_TOTALS.key).agg(
        sum_or_zero("streams_count").alias("current_month_plays"),
        sum_or_zero("skips_count").alias("current_month_skips"),
    )


def track_totals_from_user_totals(user_totals: DataFrame) -> DataFrame:
    """Count the distinct users who played and who skipped each track in the month. Input keys must be unique."""
    return user_totals.groupBy(*TRACK_TOTALS.key).agg(
        F.expr("count_if(current_month_plays > 0) AS current_month_users"),
        F.expr("count_if(current_month_skips > 0) AS current_month_skipusers"),
    )


def upsert_totals(target: DataFrame, source: DataFrame, table: Table) -> DataFrame:
    """Upsert `source` into `target`, zeroing counters for keys absent from `source` and adding an `outcome` column."""
    key_columns = list(table.key)
    existing = (
        target.dropDuplicates(key_columns).withColumn("known", F.lit(True)).alias("old")
    )
    counter_exprs = {name: f"coalesce(fresh.{name}, 0)" for name in table.counters()}
    is_unchanged = " AND ".join(
        f"old.{name} <=> {expr}" for name, expr in counter_exprs.items()
    )
    return existing.join(source.alias("fresh"), key_columns, "full").selectExpr(
        *key_columns,
        *[f"{expr} AS {name}" for name, expr in counter_exprs.items()],
        f"CASE WHEN known IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS outcome",
    )


def recount_lifetime_totals(
    state: DataFrame, counts: DataFrame, table: Table
) -> DataFrame:
    """Recompute each state row's lifetime likes and dislikes, and their difference from the stored totals.

    Weekly rows duplicate daily rows and are excluded. Monthly rows replace compacted daily rows and are included.
    """
    history = counts.filter(F.col("date_type").isin(DAILY, MONTHLY))
    recomputed = history.groupBy(*table.key).agg(*_lifetime_sums()).alias("fresh")
    return (
        state.alias("stored")
        .join(recomputed, list(table.key), "left")
        .selectExpr(
            *table.key,
            *[f"coalesce(fresh.{name}, 0) AS {name}" for name in LIFETIME_TOTALS],
            "coalesce(fresh.total_likes, 0) - stored.total_likes AS likes_correction",
            "coalesce(fresh.total_dislikes, 0) - stored.total_dislikes AS dislikes_correction",
        )
    )


def is_compactable(settings: RunSettings) -> Column:
    """Match daily rows with non-null keys in calendar months that end before the lookback window."""
    cutoff_date = settings.days_back(settings.lookback_days - 1).replace(day=1)
    return (
        (F.col("date_type") == DAILY)
        & all_not_null(COUNT_KEY)
        & (F.col("startdate") < cutoff_date)
    )


def aggregate_monthly_rows(counts: DataFrame, settings: RunSettings) -> DataFrame:
    """Roll up compactable daily rows to one row per key and month, merging in any existing monthly rows."""
    month_start = F.trunc("startdate", "month")
    is_monthly = (F.col("date_type") == MONTHLY) & (F.col("startdate") == month_start)
    return (
        counts.withColumn("is_day", is_compactable(settings))
        .filter(F.col("is_day") | is_monthly)
        .withColumns({"date_type": F.lit(MONTHLY), "startdate": month_start})
        .groupBy(*COUNT_KEY)
        .agg(
            *[sum_or_zero(name).alias(name) for name in COUNT_COLUMNS],
            F.count("*").alias("rows_replaced"),
            F.bool_or("is_day").alias("has_days"),
        )
        .filter("has_days")
        .drop("has_days")
    )


def _lifetime_sums() -> list[Column]:
    return [
        sum_or_zero("likes_count").alias("total_likes"),
        sum_or_zero("dislikes_count").alias("total_dislikes"),
    ]
