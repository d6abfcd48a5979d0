"""Compute trailing sums and exact trailing distinct listener counts for all dates at once.

Exploding each row into all 30 windows that contain it would multiply the shuffle size by 30. Instead,
deltas are emitted when a row enters and leaves a window, and a running sum gives each date's value.
All window functions here process a few rows per date, so partition size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.sources.sizing import estimate_partition_count


def aggregate_listener_days(
    activity: DataFrame, key: Sequence[str], metrics: Sequence[str] = ("plays",)
) -> DataFrame:
    """Sum `metrics` per key, user and date, adding the days since the user's previous play and until the next.

    `metrics` must include `plays`. `days_since_play` and `days_until_play` are null if there is no such play.
    """
    listener_days = activity.groupBy(*key, "user_id", "startdate").agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    over_clause = (
        f"IGNORE NULLS OVER (PARTITION BY {', '.join(key)}, user_id ORDER BY startdate)"
    )
    return listener_days.withColumn(
        "play_date", F.expr("IF(plays > 0, startdate, NULL)")
    ).selectExpr(
        *listener_days.columns,
        f"datediff(startdate, lag(play_date) {over_clause}) AS days_since_play",
        f"datediff(lead(play_date) {over_clause}, startdate) AS days_until_play",
    )


def trailing_totals(
    listener_days: DataFrame,
    key: Sequence[str],
    periods: Mapping[str, int],
    metrics: Sequence[str],
    date_bounds: tuple[date, date] | None = None,
) -> DataFrame:
    """Compute totals for the periods ending on each `as_of` date, from the output of `aggregate_listener_days`.

    Returns one row per key and date whose longest period contains any input row. A period named 'week'
    produces the columns `week_<metric>` and `week_users`, the number of distinct users with a play.
    """
    deltas = _daily_deltas(listener_days, key, periods, metrics)
    total_columns = [
        column for column in deltas.columns if column not in (*key, "change_date")
    ]
    over_clause = f"OVER (PARTITION BY {', '.join(key)} ORDER BY change_date)"
    intervals = deltas.selectExpr(
        *key,
        "change_date AS valid_from",
        f"date_sub(lead(change_date) {over_clause}, 1) AS valid_to",
        *[f"sum({column}) {over_clause} AS {column}" for column in total_columns],
    ).filter(F.col(f"{max(periods, key=periods.get)}_rows") > 0)
    if date_bounds:
        start_date, end_date = map(F.lit, date_bounds)
        clipped = {
            "valid_from": F.greatest("valid_from", start_date),
            "valid_to": F.least("valid_to", end_date),
        }
        intervals = intervals.withColumns(clipped)
    # When several deltas share a date, only the last one has a non-empty validity interval.
    intervals = intervals.filter("valid_from <= valid_to")
    as_of = F.explode(F.sequence("valid_from", "valid_to")).alias("as_of")
    return intervals.select(
        *key,
        as_of,
        *[column for column in total_columns if not column.endswith("_rows")],
    )


def _daily_deltas(
    listener_days: DataFrame,
    key: Sequence[str],
    periods: Mapping[str, int],
    metrics: Sequence[str],
) -> DataFrame:
    """Compute the deltas to the totals as each date's rows enter and leave the trailing windows.

    A user enters a window on a play with no previous play within the window length, and leaves one window
    length after a play with no subsequent play in that time. Rows are repartitioned by key before they
    are exploded, so the deltas are never shuffled.
    """
    daily_aggs = {name: f"sum({name})" for name in metrics} | {"_rows": "count(*)"}
    entry_columns, exit_columns = {}, {}
    for period, window_days in periods.items():
        source_columns = {f"{period}_{name}": name for name in metrics} | {
            f"{period}_rows": "_rows"
        }
        gap_count_template = (
            f"count_if(plays > 0 AND coalesce({{}} > {window_days}, true))"
        )
        daily_aggs[f"_{period}_entering"] = gap_count_template.format("days_since_play")
        daily_aggs[f"_{period}_leaving"] = gap_count_template.format("days_until_play")
        entry_columns |= source_columns | {f"{period}_users": f"_{period}_entering"}
        exit_columns[period] = source_columns | {
            f"{period}_users": f"_{period}_leaving"
        }

    def build_delta(
        offset_days: int, sign: str, source_columns: Mapping[str, str]
    ) -> str:
        field_exprs = [
            f"{sign}{source_columns.get(column, '0L')} AS {column}"
            for column in entry_columns
        ]
        return f"struct(date_add(startdate, {offset_days}) AS change_date, {', '.join(field_exprs)})"

    deltas = [
        build_delta(0, "", entry_columns),
        *[build_delta(periods[name], "-", exit_columns[name]) for name in periods],
    ]
    return (
        listener_days.groupBy(*key, "startdate")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in daily_aggs.items()])
        .repartition(estimate_partition_count(listener_days), *key)
        .selectExpr(*key, f"inline(array({', '.join(deltas)}))")
    )
