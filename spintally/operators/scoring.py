"""Compute ranking scores as the Wilson lower bound of weighted positive and negative signals."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import evaluate_once
from spintally.functions.wilson import wilson_lower_bound
from spintally.model import TRACK_TOTALS, USER_TOTALS, Table
from spintally.operators.joins import join_lookup
from spintally.operators.updates import Update
from spintally.settings import DEFAULT_Z, RunSettings


@dataclass(frozen=True)
class ScoreRule:
    """Signal weights by column. The alias `stored` is the scored row and `totals` is its cross-station totals row."""

    totals: Table
    positive: Mapping[str, float]
    negative: Mapping[str, float]


# The service's signal weights are intentionally asymmetric: a skip is a stronger signal than a play.
TRACK_SCORE = ScoreRule(
    TRACK_TOTALS,
    positive={
        "totals.current_month_users": 0.1,
        "stored.current_day_users": 0.8,
        "stored.current_week_likeusers": 1,
        "stored.current_month_users": 0.5,
        "stored.total_likes": 1,
    },
    negative={
        "totals.current_month_skipusers": 0.2,
        "stored.current_day_skipusers": 1,
        "stored.current_week_dislikeusers": 1,
        "stored.current_month_skipusers": 1,
        "stored.total_dislikes": 1,
    },
)
USER_SCORE = ScoreRule(
    USER_TOTALS,
    positive={
        "totals.current_month_plays": 0.1,
        "stored.current_day_plays": 0.8,
        "stored.current_week_likes": 1,
        "stored.current_month_plays": 0.5,
        "stored.total_likes": 1,
    },
    negative={
        "totals.current_month_skips": 0.2,
        "stored.current_day_skips": 1,
        "stored.current_week_dislikes": 1,
        "stored.current_month_skips": 1,
        "stored.total_dislikes": 1,
    },
)
# Smoothing term added to both weighted sums, so that rows with no activity still get a score.
BASE_WEIGHT = 0.001


def rescore(
    state: DataFrame, totals: DataFrame, rule: ScoreRule, z: float = DEFAULT_Z
) -> Update:
    """Score every row with a matching totals row, regardless of stamp date. Unmatched rows keep their score."""
    joined = _with_scores(state, totals, rule, z)
    return Update(
        joined,
        state.columns,
        F.col("totals.matched").isNotNull(),
        {"wilson_score": "_score"},
    )


def score_tracks(
    tracks: DataFrame, track_totals: DataFrame, settings: RunSettings
) -> Update:
    """Rescore track rows from their listener counts."""
    return rescore(tracks, track_totals, TRACK_SCORE, settings.z)


def score_users(
    users: DataFrame, user_totals: DataFrame, settings: RunSettings
) -> Update:
    """Rescore user rows from the listener's own plays and reactions."""
    return rescore(users, user_totals, USER_SCORE, settings.z)


def zero_fill_scores(update: Update) -> DataFrame:
    """Apply a score update to all rows, using 0 where no new score can be computed."""
    filled = {
        column: f"coalesce({expr}, 0D)" for column, expr in update.assignments.items()
    }
    return replace(update, where=F.lit(True), assignments=filled).rows()


def explain_scores(
    state: DataFrame, totals: DataFrame, rule: ScoreRule, z: float = DEFAULT_Z
) -> DataFrame:
    """Return the rescored rows with the diagnostic columns `matched`, `positive_weight` and `negative_weight`."""
    return _with_scores(state, totals, rule, z).selectExpr(
        "stored.* EXCEPT (wilson_score)",
        "totals.matched IS NOT NULL AS matched",
        "_positive AS positive_weight",
        "_negative AS negative_weight",
        "IF(totals.matched, _score, stored.wilson_score) AS wilson_score",
    )


def _with_scores(
    state: DataFrame, totals: DataFrame, rule: ScoreRule, z: float
) -> DataFrame:
    key_columns = list(rule.totals.key)
    deduplicated_totals = totals.dropDuplicates(key_columns).withColumn(
        "matched", F.lit(True)
    )
    return (
        join_lookup(
            state.alias("stored"),
            deduplicated_totals.alias("totals"),
            key_columns,
            "left",
        )
        .select(
            "*",
            evaluate_once(
                _positive=_weighted_sum(rule.positive),
                _negative=_weighted_sum(rule.negative),
            ),
        )
        .withColumn(
            "_score", wilson_lower_bound(F.col("_positive"), F.col("_negative"), z)
        )
    )


def _weighted_sum(weights: Mapping[str, float]) -> Column:
    """Sum the signals with weights scaled by 1000 and divide once, for decimal accuracy at the speed of doubles."""
    terms = [f"{signal} * {weight * 1000:g}D" for signal, weight in weights.items()]
    return F.expr(f"({' + '.join(terms)} + {BASE_WEIGHT * 1000:g}D) / 1000")
