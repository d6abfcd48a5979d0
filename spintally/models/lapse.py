"""Predict churn: which monthly active listeners will have no plays in the next two weeks.

The model is a logistic regression on listening recency and frequency. It is trained on snapshots from
earlier dates, whose labels were already known at the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import sum_or_zero
from spintally.functions.periods import in_window_ending
from spintally.model import LISTENER_KEY
from spintally.models.regression import fit_logistic
from spintally.operators.activity import get_daily_activity
from spintally.sources.scratch import materialize

HORIZON_DAYS = 14
MONTH_DAYS = 30

_LOOKBACK_DAYS = 2 * MONTH_DAYS
# Training snapshot dates, in days before the cutoff. Each must be at least the horizon to avoid label leakage.
_TRAINING_LAGS = (14, 21, 28)

_FEATURES = {
    "silence": "ln(1 + idle_days)",
    "week_habit": "ln(1 + week_days)",
    "month_habit": "ln(1 + month_days)",
    "missed_visits": "ln(1 + idle_days * remembered_days / (oldest_age - idle_days + 7))",
}


def predict_lapses(counts: DataFrame, cutoff: date) -> DataFrame:
    """Return the actual outcome and predicted lapse probability of each listener active in the month up to `cutoff`."""
    snapshots = materialize(_build_listener_snapshots(counts, cutoff), "situations")
    examples = snapshots.filter("lag > 0").selectExpr(
        "*", "double(lapsed) AS label", "1D AS weight"
    )
    probability = (
        fit_logistic(examples, list(_FEATURES)).probability().alias("lapse_probability")
    )
    return snapshots.filter("lag = 0").select(
        *LISTENER_KEY, "month_plays", "lapsed", probability
    )


def _build_listener_snapshots(counts: DataFrame, cutoff: date) -> DataFrame:
    """Build features and labels for monthly active listeners as of the cutoff (lag 0) and each training date."""
    window_days = _LOOKBACK_DAYS + max(_TRAINING_LAGS) + HORIZON_DAYS
    daily_plays = (
        get_daily_activity(counts)
        .filter(
            in_window_ending(window_days, cutoff + timedelta(days=HORIZON_DAYS))
            & (F.col("plays") > 0)
        )
        .groupBy(
            *LISTENER_KEY, F.datediff(F.lit(cutoff), "startdate").alias("days_back")
        )
        .agg(F.sum("plays").alias("plays"))
    )
    return (
        daily_plays.withColumn("lag", F.explode(F.lit([0, *_TRAINING_LAGS])))
        .withColumn("age", F.expr("days_back - lag"))
        .filter(f"age >= -{HORIZON_DAYS} AND age < {_LOOKBACK_DAYS}")
        .groupBy(*LISTENER_KEY, "lag")
        .agg(
            F.expr("count_if(age < 0) = 0 AS lapsed"),
            sum_or_zero("plays", f"age >= 0 AND age < {MONTH_DAYS}").alias(
                "month_plays"
            ),
            F.expr("min(age) FILTER (WHERE age >= 0) AS idle_days"),
            F.expr("max(age) AS oldest_age"),
            F.expr("count_if(age >= 0 AND age < 7) AS week_days"),
            F.expr(f"count_if(age >= 0 AND age < {MONTH_DAYS}) AS month_days"),
            F.expr("count_if(age >= 0) AS remembered_days"),
        )
        .filter("month_days > 0")
        .withColumns({name: F.expr(feature) for name, feature in _FEATURES.items()})
    )
