"""Refresh the week and month counters in the user and track state tables.

Each refresh first aggregates its source to one row per key, so hot keys and duplicate rows are
combined before the shuffle and the join with the state table is one-to-one.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import all_not_null
from spintally.functions.periods import (
    date_literal,
    in_last_days,
    in_lookback,
    is_due_for_rollover,
)
from spintally.model import (
    METRICS,
    ROLLING_PERIODS,
    TRACK_KEY,
    TRACK_STATE,
    USER_KEY,
    USER_STATE,
    Table,
)
from spintally.operators.updates import Update, update_from
from spintally.settings import RunSettings


def with_period_flags(counts: DataFrame, settings: RunSettings) -> DataFrame:
    """Add the boolean columns `in_week` and `in_month` to the count rows."""
    return counts.withColumns(
        {
            f"in_{name}": in_last_days(days, settings)
            for name, days in settings.periods.items()
        }
    )


def period_sums(*, nulls_as_zero: bool = False) -> list[Column]:
    """Build aggregate expressions for the ten week and month counters, over count rows with period flags.

    Rows outside the period contribute 0 and null counts are ignored, so a counter is null only if every
    row is in the period and has a null count.
    """
    template = "coalesce({}, 0)" if nulls_as_zero else "{}"
    return [
        F.expr(
            template.format(f"sum(IF(in_{period}, {metric.count_column}, 0))")
            + f" AS current_{period}_{metric.name}"
        )
        for period in ROLLING_PERIODS
        for metric in METRICS
    ]


def sum_counts(
    counts: DataFrame, settings: RunSettings, *extra_aggs: Column
) -> DataFrame:
    """Aggregate week and month counters, plus `extra_aggs`, for each key with a count row in the lookback window.

    `counts` may be a streaming DataFrame.
    """
    recent_counts = counts.filter(in_lookback(settings) & all_not_null(USER_KEY))
    return (
        with_period_flags(recent_counts, settings)
        .groupBy(*USER_KEY)
        .agg(*period_sums(), *extra_aggs)
    )


def sum_user_rows(users: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate user rows by station track into week and month sums and listener counts, plus `extra_aggs`."""
    counter_exprs = []
    for period in ROLLING_PERIODS:
        prefix = f"current_{period}_"
        counter_exprs += [
            f"sum({prefix}{metric.name}) AS {prefix}{metric.name}" for metric in METRICS
        ]
        counter_exprs += [
            f"count_if({prefix}{metric.name} > 0) AS {prefix}{metric.listeners}"
            for metric in METRICS
        ]
    return users.groupBy(*TRACK_KEY).agg(*map(F.expr, counter_exprs), *extra_aggs)


def day_reset_assignments(table: Table, settings: RunSettings) -> dict[str, str]:
    """Return SQL assignments that set `stamp_date` to the run date and reset the day counters to 0."""
    return {
        "stamp_date": date_literal(settings.run_date),
        **dict.fromkeys(table.counters("day"), "0L"),
    }


def refresh_state(
    table: Table, state: DataFrame, sums: DataFrame, settings: RunSettings
) -> Update:
    """Roll over due rows that have a match in `sums`: set the stamp date, reset day counters and copy the sums.

    A due row without a match is frozen: its stamp date and counters stay unchanged.
    """
    update = update_from(state, sums, table.key)
    assignments = day_reset_assignments(table, settings) | update.assignments
    return replace(
        update,
        where=update.where & is_due_for_rollover(settings),
        assignments=assignments,
    )


def refresh_users(users: DataFrame, counts: DataFrame, settings: RunSettings) -> Update:
    """Recompute the counters of due user rows from the count rows in the lookback window."""
    return refresh_state(USER_STATE, users, sum_counts(counts, settings), settings)


def refresh_tracks(
    tracks: DataFrame, users: DataFrame, settings: RunSettings
) -> Update:
    """Recompute the counters of due track rows from all their user rows, including frozen ones."""
    return refresh_state(TRACK_STATE, tracks, sum_user_rows(users), settings)


def zero_fill_users(
    users: DataFrame, counts: DataFrame, settings: RunSettings
) -> DataFrame:
    """Refresh and return only the due user rows. Missing or null sums become 0, so no row is frozen."""
    return zero_fill(USER_STATE, users, sum_counts(counts, settings), settings)


def zero_fill_tracks(
    tracks: DataFrame, users: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return only the due track rows, refreshed from `users`. Missing or null sums become 0."""
    return zero_fill(TRACK_STATE, tracks, sum_user_rows(users), settings)


def zero_fill(
    table: Table, state: DataFrame, sums: DataFrame, settings: RunSettings
) -> DataFrame:
    """Roll over and return only the due rows, treating missing or null sums as 0."""
    update = refresh_state(table, state, sums, settings)
    filled = {
        name: f"coalesce({update.assignments[name]}, 0)"
        for name in table.counters(*ROLLING_PERIODS)
    }
    return replace(
        update,
        where=is_due_for_rollover(settings),
        assignments=update.assignments | filled,
    ).assigned_rows()
