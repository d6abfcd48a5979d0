"""Reconciliation checks: counters vs. source counts, track vs. user state, and the two rollover variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import is_distinct_sql, sum_or_zero
from spintally.functions.periods import date_literal
from spintally.model import (
    COUNT_COLUMNS,
    DAILY,
    METRICS,
    TRACK_KEY,
    USER_KEY,
    WEEKLY,
    Table,
)
from spintally.operators.activity import filter_complete_rows
from spintally.settings import RunSettings

_DAY_KEY = [*USER_KEY, "startdate"]


def compute_stale_play_share(
    refreshed_users: DataFrame, settings: RunSettings
) -> DataFrame:
    """Compute the share of each station track's monthly plays from rows still stale after the refresh."""
    is_stale = f"NOT stamp_date <=> {date_literal(settings.run_date)}"
    return (
        refreshed_users.filter("current_month_plays > 0")
        .groupBy(*TRACK_KEY)
        .agg(
            F.expr(f"count_if({is_stale}) AS frozen_users"),
            sum_or_zero("current_month_plays", is_stale).alias("frozen_plays"),
            F.count("*").alias("month_users"),
            F.sum("current_month_plays").alias("month_plays"),
        )
        .filter("frozen_users > 0")
        .withColumn("frozen_share", F.expr("frozen_plays / month_plays"))
    )


def find_counter_drift(
    users: DataFrame, counts: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return one row per stored weekly or monthly counter that differs from the daily counts as of `stamp_date`."""
    dated_users = users.filter("stamp_date IS NOT NULL")
    daily_counts = (
        filter_complete_rows(counts)
        .groupBy(*_DAY_KEY)
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )
    expected_exprs = {
        f"current_{period}_{metric.name}": f"sum(IF(age < {window_days}, {metric.count_column}, 0))"
        for period, window_days in settings.periods.items()
        for metric in METRICS
    }
    expected_totals = (
        daily_counts.join(dated_users.select(*USER_KEY, "stamp_date"), list(USER_KEY))
        .withColumn("age", F.datediff("stamp_date", "startdate"))
        .filter(F.col("age").between(0, settings.month_days - 1))
        .groupBy(*USER_KEY)
        .agg(
            *[
                F.expr(f"{sum_expr} AS expected_{name}")
                for name, sum_expr in expected_exprs.items()
            ]
        )
    )
    stack_args = ", ".join(
        f"'{name}', {name}, coalesce(expected_{name}, 0)" for name in expected_exprs
    )
    return (
        dated_users.join(expected_totals, list(USER_KEY), "left")
        .selectExpr(
            *USER_KEY,
            f"stack({len(expected_exprs)}, {stack_args}) AS (counter_name, stored_value, expected_value)",
        )
        .filter("NOT stored_value <=> expected_value")
    )


def reconcile_tracks_with_users(tracks: DataFrame, users: DataFrame) -> DataFrame:
    """Return station tracks missing from either table, or whose monthly plays or listeners differ between them."""
    track_counters = tracks.selectExpr(
        *TRACK_KEY,
        "current_month_plays AS track_plays",
        "current_month_users AS track_users",
        "true AS known",
    )
    user_aggregates = users.groupBy(*TRACK_KEY).agg(
        sum_or_zero("current_month_plays").alias("summed_plays"),
        F.expr("count_if(current_month_plays > 0) AS summed_users"),
    )
    finding = (
        F.when(F.col("known").isNull(), "no_track_row")
        .when(F.col("summed_users").isNull(), "no_user_rows")
        .when(
            ~F.expr("track_plays <=> summed_plays AND track_users <=> summed_users"),
            "differs",
        )
    )
    return (
        track_counters.join(user_aggregates, list(TRACK_KEY), "full")
        .select(
            *TRACK_KEY,
            finding.alias("finding"),
            "track_plays",
            "summed_plays",
            "track_users",
            "summed_users",
        )
        .filter("finding IS NOT NULL")
    )


def reconcile_weekly_with_daily(counts: DataFrame) -> DataFrame:
    """Return weekly rows whose plays or skips differ from the daily totals for the seven days from `startdate`."""

    def aggregate_counts(grain: str, prefix: str) -> DataFrame:
        return (
            filter_complete_rows(counts, grain)
            .groupBy(*_DAY_KEY)
            .agg(sum_or_zero("streams_count"), sum_or_zero("skips_count"))
            .toDF(*_DAY_KEY, f"{prefix}_plays", f"{prefix}_skips")
        )

    exploded_weeks = aggregate_counts(WEEKLY, "weekly").selectExpr(
        "*", "explode(sequence(startdate, date_add(startdate, 6))) AS day"
    )
    return (
        exploded_weeks.join(
            aggregate_counts(DAILY, "daily").withColumnRenamed("startdate", "day"),
            [*USER_KEY, "day"],
            "left",
        )
        .groupBy(*_DAY_KEY)
        .agg(
            F.max("weekly_plays").alias("weekly_plays"),
            sum_or_zero("daily_plays").alias("daily_plays"),
            F.max("weekly_skips").alias("weekly_skips"),
            sum_or_zero("daily_skips").alias("daily_skips"),
        )
        .filter("weekly_plays <> daily_plays OR weekly_skips <> daily_skips")
    )


def compare_rollover_variants(
    freeze_result: DataFrame, zero_fill_result: DataFrame, table: Table
) -> DataFrame:
    """Compare the freeze variant's rows with the zero-fill variant's, summarized by group and first difference."""

    def any_differs(*columns: str) -> str:
        return " OR ".join(
            is_distinct_sql(column, f"freezing.{column}", f"filled.{column}")
            for column in columns
        )

    outcome = F.expr(
        "CASE WHEN filled.kept IS NULL THEN 'dropped'"
        f" WHEN {any_differs(*table.counters())} THEN 'counters_differ'"
        f" WHEN {any_differs('wilson_score')} THEN 'score_differs'"
        f" WHEN {any_differs('stamp_date')} THEN 'stamp_differs' ELSE 'same' END"
    )
    month_plays_gap = sum_or_zero("filled.current_month_plays") - sum_or_zero(
        "freezing.current_month_plays"
    )
    return (
        freeze_result.alias("freezing")
        .join(
            zero_fill_result.withColumn("kept", F.lit(True)).alias("filled"),
            list(table.key),
            "left",
        )
        .groupBy("group_id", outcome.alias("outcome"))
        .agg(F.count("*").alias("row_count"), month_plays_gap.alias("month_plays_gap"))
    )
