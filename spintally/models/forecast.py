"""Forecast next week's plays for each station track.

The baseline is the median of the track's last eight weekly totals. A median regression, trained on the last
week before the cutoff, adjusts it by how far recent weeks deviate from it. Only weekly totals are used, so
every play counts regardless of how rows are split. Medians keep a single spike from skewing the forecast.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import sum_or_zero
from spintally.functions.periods import in_window_ending
from spintally.model import TRACK_KEY
from spintally.models.regression import fit_median
from spintally.operators.activity import get_daily_activity
from spintally.sources.scratch import materialize

HORIZON_DAYS = 7
MONTH_DAYS = 30

_LOOKBACK_WEEKS = 8


def _recent_median_sql(num_weeks: int) -> str:
    sorted_sql = f"sort_array(slice(weeks, 1, {num_weeks}))"
    return (
        f"({sorted_sql}[{(num_weeks - 1) // 2}] + {sorted_sql}[{num_weeks // 2}]) / 2"
    )


# All features except `is_played` are 0 for a track with constant weekly plays. `is_played` lets the forecast
# for rarely played tracks fall slightly below their baseline.
_FEATURES = {
    "last_week": "weeks[0] - usual",
    "lower_of_two": "least(weeks[0], weeks[1]) - usual",
    "middle_of_three": f"{_recent_median_sql(3)} - usual",
    "middle_of_four": f"{_recent_median_sql(4)} - usual",
    "quietest_week": "array_min(weeks) - usual",
    "is_played": "least(usual, 1)",
}


def forecast_week(counts: DataFrame, cutoff: date) -> DataFrame:
    """Return previous, actual and forecast weekly plays for each station track played in the month up to `cutoff`."""
    snapshots = materialize(_build_track_snapshots(counts, cutoff), "situations")
    examples = snapshots.filter("lag > 0").withColumn(
        "label", F.col("actual_plays") - F.col("usual")
    )
    adjustment = fit_median(examples, list(_FEATURES), resolution=0.5).value()
    forecast = F.greatest(F.col("usual") + adjustment, F.lit(0.0)).alias(
        "forecast_plays"
    )
    return snapshots.filter("lag = 0").select(
        *TRACK_KEY, "last_week_plays", "actual_plays", forecast
    )


def _build_track_snapshots(counts: DataFrame, cutoff: date) -> DataFrame:
    """Build features for monthly active tracks as of the cutoff (lag 0) and one week earlier.

    The `weeks` column holds weekly play totals, most recent first.
    """
    in_date_range = in_window_ending(
        (_LOOKBACK_WEEKS + 2) * HORIZON_DAYS, cutoff + timedelta(days=HORIZON_DAYS)
    )
    next_week_plays, *past_weekly_plays = [
        sum_or_zero("plays", f"week = {week}") for week in range(-1, _LOOKBACK_WEEKS)
    ]
    return (
        get_daily_activity(counts)
        .filter(in_date_range & (F.col("plays") > 0))
        .withColumn("lag", F.explode(F.lit([0, HORIZON_DAYS])))
        .withColumn("age", F.datediff(F.lit(cutoff), "startdate") - F.col("lag"))
        .withColumn("week", F.floor(F.col("age") / HORIZON_DAYS))
        .groupBy(*TRACK_KEY, "lag")
        .agg(
            F.array(*past_weekly_plays).alias("weeks"),
            past_weekly_plays[0].alias("last_week_plays"),
            next_week_plays.alias("actual_plays"),
            F.expr(f"bool_or(age >= 0 AND age < {MONTH_DAYS}) AS in_month"),
        )
        .filter("in_month")
        .withColumn("usual", F.expr(_recent_median_sql(_LOOKBACK_WEEKS)))
        .withColumns({name: F.expr(feature) for name, feature in _FEATURES.items()})
    )
