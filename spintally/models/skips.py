"""Predict the probability that a listener skips a station track, using learned rather than hand-tuned weights.

A logistic regression uses three skip rates as features: per listener, per track, and per listener, station
and track. Each is smoothed towards the group's rate when it is based on few plays. The model is trained
on the last week before the cutoff, with features computed from the history before that week.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.periods import in_window_ending
from spintally.model import GROUP_TRACK_KEY, LISTENER_KEY, USER_KEY
from spintally.models.regression import fit_logistic
from spintally.operators.activity import get_daily_activity
from spintally.operators.joins import join_lookup, broadcast_join_if_small
from spintally.session import rebind_to_session
from spintally.sources.scratch import materialize
from spintally.sources.sizing import with_bounded_tasks

HORIZON_DAYS = 7

# Prior strength per level: the number of plays at which its rate has the same weight as the group's rate.
_PRIOR_PLAYS = {"listener": 8, "track": 15, "own": 5}
_FEATURES = ["group_odds", *[f"{level}_odds" for level in _PRIOR_PLAYS]]

# Feature inputs: history before the training week (early) and all history up to the cutoff (known).
_HISTORY_COLUMNS = ("early_plays", "early_skips", "known_plays", "known_skips")


def predict_skips(counts: DataFrame, cutoff: date) -> DataFrame:
    """Return plays, skips and the predicted skip_probability for each key played in the week after `cutoff`."""
    history = materialize(
        _aggregate_history(with_bounded_tasks(counts), cutoff), "history"
    )
    key_stats = rebind_to_session(
        materialize(_with_history_totals(history), "evidence"), counts.sparkSession
    )
    labels_sql = (
        "stack(2, 1D, held_skips, 0D, held_plays - held_skips) AS (label, weight)"
    )
    model = fit_logistic(
        _with_log_odds(key_stats, "early").selectExpr("*", labels_sql), _FEATURES
    )
    return (
        _with_log_odds(key_stats, "known")
        .filter("test_plays > 0")
        .select(*USER_KEY, "test_plays", "test_skips", model.probability())
        .toDF(*USER_KEY, "plays", "skips", "skip_probability")
    )


def _aggregate_history(counts: DataFrame, cutoff: date) -> DataFrame:
    """Sum plays and skips per key over four periods, capping each period's skips at its plays."""
    day = F.col("startdate")
    horizon = timedelta(days=HORIZON_DAYS)
    periods = {
        "early": day <= cutoff - horizon,
        "held": in_window_ending(HORIZON_DAYS, cutoff),
        "known": day <= cutoff,
        "test": day > cutoff,
    }
    agg_exprs = []
    for period, in_period in periods.items():
        plays, skips = (
            F.sum(F.when(in_period, F.col(name)).otherwise(0))
            for name in ("plays", "skips")
        )
        agg_exprs += [
            plays.alias(f"{period}_plays"),
            F.least(skips, plays).alias(f"{period}_skips"),
        ]
    return (
        get_daily_activity(counts)
        .filter(day <= cutoff + horizon)
        .groupBy(*USER_KEY)
        .agg(*agg_exprs)
    )


def _with_history_totals(history: DataFrame) -> DataFrame:
    """Return the training and prediction keys with their listener, track and group totals.

    Group totals are joined via the track totals, since joining on the group alone would skew rows into a few tasks.
    """

    def aggregate_totals(level: str, key: Sequence[str]) -> DataFrame:
        return history.groupBy(*key).agg(
            *[F.sum(name).alias(f"{level}_{name}") for name in _HISTORY_COLUMNS]
        )

    group_totals = materialize(aggregate_totals("group", ["group_id"]), "groups")
    track_totals = broadcast_join_if_small(
        aggregate_totals("track", GROUP_TRACK_KEY), group_totals, ["group_id"]
    )
    active_keys = history.filter("held_plays > 0 OR test_plays > 0")
    key_totals = active_keys.withColumnsRenamed(
        {name: f"own_{name}" for name in _HISTORY_COLUMNS}
    )
    return join_lookup(
        join_lookup(
            key_totals, aggregate_totals("listener", LISTENER_KEY), LISTENER_KEY
        ),
        track_totals,
        GROUP_TRACK_KEY,
    )


def _with_log_odds(key_stats: DataFrame, period: str) -> DataFrame:
    """Add the group's skip log odds for `period` and each smoothed rate's log-odds offset from it."""
    levels = ("group", *_PRIOR_PLAYS)
    period_stats = key_stats.withColumnsRenamed(
        {
            f"{level}_{period}_{name}": f"{level}_{name}"
            for level in levels
            for name in ("plays", "skips")
        }
    )
    offset_exprs = [
        f"ln(({level}_skips + {prior_plays} * rate) / ({level}_plays - {level}_skips + {prior_plays} * (1 - rate)))"
        f" - group_odds AS {level}_odds"
        for level, prior_plays in _PRIOR_PLAYS.items()
    ]
    return period_stats.selectExpr(
        "*",
        "(group_skips + 1) / (group_plays + 2) AS rate",
        "ln((group_skips + 1) / (group_plays - group_skips + 1)) AS group_odds",
    ).selectExpr("*", *offset_exprs)
