"""Exact audience and engagement metrics computed directly from the daily counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spintally.functions.columns import sum_or_zero
from spintally.functions.periods import in_window_ending, in_last_days
from spintally.model import (
    GROUP_TRACK_KEY,
    METRIC_NAMES,
    STATION_KEY,
    TRACK_KEY,
    USER_KEY,
)
from spintally.operators.activity import get_daily_activity
from spintally.operators.joins import broadcast_join_if_small
from spintally.operators.trailing import aggregate_listener_days, trailing_totals
from spintally.settings import RunSettings
from spintally.sources.scratch import materialize


def compute_engagement(counts: DataFrame, settings: RunSettings) -> DataFrame:
    """Compute monthly activity, distinct listeners and tracks, and skip rate by station, by group and overall.

    Rows are pre-aggregated by (station, listener) and (station, track), so the distinct counts at the
    three rollup levels expand those aggregates rather than the raw count rows.
    """
    month_activity = get_daily_activity(counts).filter(
        in_last_days(settings.month_days, settings)
    )
    pre_aggregated = month_activity.groupingSets(
        [[*STATION_KEY, "user_id"], list(TRACK_KEY)], *USER_KEY
    ).agg(*[F.sum(name).alias(name) for name in METRIC_NAMES])
    return (
        pre_aggregated.rollup(*STATION_KEY)
        .agg(
            F.expr(
                "element_at(map(0, 'station', 1, 'group', 3, 'all'), int(grouping_id())) AS level"
            ),
            *[
                sum_or_zero(name, "user_id IS NULL").alias(name)
                for name in METRIC_NAMES
            ],
            F.expr("count(DISTINCT IF(plays > 0, user_id, NULL)) AS listeners"),
            F.expr("count(DISTINCT IF(plays > 0, track_id, NULL)) AS tracks"),
        )
        .select("level", *STATION_KEY, *METRIC_NAMES, "listeners", "tracks")
        .withColumn("skip_rate", F.try_divide("skips", "plays"))
    )


def count_active_listeners(
    counts: DataFrame, start_date: date, settings: RunSettings
) -> DataFrame:
    """Count active, new and returning listeners per group for each date from `start_date` to the run date.

    A listener counts as returning if their previous play was more than a month earlier.
    """
    activity = get_daily_activity(counts)
    listener_days = aggregate_listener_days(
        activity.filter("plays > 0"), ["group_id"]
    ).selectExpr(
        "*",
        "IF(days_since_play IS NULL, 1, 0) AS new",
        f"IF(days_since_play > {settings.month_days}, 1, 0) AS returning",
    )
    date_range = (start_date, settings.run_date)
    totals = trailing_totals(
        listener_days,
        ["group_id"],
        {"day": 1, **settings.periods},
        ["new", "returning"],
        date_range,
    )
    dates = F.explode(F.sequence(*map(F.lit, date_range))).alias("as_of")
    return (
        activity.select("group_id")
        .distinct()
        .select("group_id", dates)
        .join(totals, ["group_id", "as_of"], "left")
        .selectExpr(
            "group_id",
            "as_of",
            "day_users",
            "week_users",
            "month_users",
            "day_new AS new_users",
            "day_returning AS returning_users",
        )
        .fillna(0)
    )


def compute_rolling_deltas(
    counts: DataFrame, as_of: date, settings: RunSettings
) -> DataFrame:
    """Compute the day-over-day change in each station track's rolling plays and listeners on `as_of`."""
    plays = F.col("plays")
    previous_date = as_of - timedelta(days=1)
    agg_exprs = [
        F.sum(
            F.when(in_window_ending(window_days, end_date), plays).otherwise(0)
        ).alias(f"{period}_{suffix}")
        for period, window_days in settings.periods.items()
        for suffix, end_date in (("before", previous_date), ("after", as_of))
    ]
    deltas = {
        f"{period}_plays_delta": f"sum({period}_after - {period}_before)"
        for period in settings.periods
    }
    deltas |= {
        f"{period}_users_delta": f"count_if({period}_after > 0) - count_if({period}_before > 0)"
        for period in settings.periods
    }
    return (
        get_daily_activity(counts)
        .filter(in_window_ending(settings.month_days + 1, as_of) & (plays > 0))
        .groupBy(*USER_KEY)
        .agg(*agg_exprs)
        .groupBy(*TRACK_KEY)
        .agg(*[F.expr(f"{delta} AS {name}") for name, delta in deltas.items()])
        .filter(" OR ".join(f"{name} <> 0" for name in deltas))
    )


def compute_fatigue_curve(
    counts: DataFrame, lookback_days: int = 30, max_bucket: int = 20
) -> DataFrame:
    """Compute skip rate by the listener's play count for the track over the preceding `lookback_days` days."""
    listener_track_key = [*GROUP_TRACK_KEY, "user_id"]
    lookback_window = (
        Window.partitionBy(*listener_track_key)
        .orderBy(F.unix_date("startdate"))
        .rangeBetween(-lookback_days, -1)
    )
    earlier_plays = F.coalesce(F.sum("plays").over(lookback_window), F.lit(0))
    agg_exprs = [F.sum("plays").alias("plays"), F.sum("skips").alias("skips")]
    return (
        get_daily_activity(counts)
        .groupBy(*listener_track_key, "startdate")
        .agg(*agg_exprs)
        .filter("plays > 0")
        .withColumn(
            "earlier_plays", F.least(earlier_plays, F.lit(max_bucket)).cast("int")
        )
        .groupBy("group_id", "earlier_plays")
        .agg(F.count("*").alias("listening_days"), *agg_exprs)
        .withColumn("skip_rate", F.expr("skips / plays"))
    )


def find_heavy_hitter_tracks(
    counts: DataFrame, settings: RunSettings, share_denominator: int = 200
) -> DataFrame:
    """Return tracks that account for at least `1 / share_denominator` of their group's monthly plays.

    Play counts are exact: sums are partially aggregated before the shuffle, so a frequency sketch would
    save nothing.
    """
    track_plays = materialize(
        get_daily_activity(counts)
        .filter(in_last_days(settings.month_days, settings) & (F.col("plays") > 0))
        .groupBy(*GROUP_TRACK_KEY)
        .agg(F.sum("plays").alias("estimated_plays")),
        "tracks",
    )
    group_plays = track_plays.groupBy("group_id").agg(
        F.sum("estimated_plays").alias("group_plays")
    )
    return broadcast_join_if_small(track_plays, group_plays, ["group_id"]).filter(
        f"estimated_plays > (group_plays - 1) DIV {share_denominator}"
    )
