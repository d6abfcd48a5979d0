"""Score diagnostics: confidence intervals, distributions and backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spintally.functions.columns import (
    SCORE_DECIMALS,
    ranking_order,
    is_valid_score,
    sum_or_zero,
)
from spintally.functions.periods import utc_date
from spintally.functions.wilson import wilson_lower_bound, wilson_upper_bound
from spintally.model import STATION_KEY, TRACK_KEY
from spintally.operators.events import filter_valid_events
from spintally.operators.ranking import top_n_per_group
from spintally.settings import DEFAULT_CONFIDENCE, DEFAULT_Z, Z_BY_CONFIDENCE
from spintally.sources.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)

_WEIGHTS = ("positive_weight", "negative_weight")


def find_low_scoring_tracks(
    score_details: DataFrame, z: float = DEFAULT_Z, threshold: float = 0.5
) -> DataFrame:
    """Return the rows from `explain_scores` whose Wilson upper bound is below `threshold`."""
    upper_bound = wilson_upper_bound(*map(F.col, _WEIGHTS), z).alias("upper_bound")
    score_bounds = score_details.select(
        *TRACK_KEY, *_WEIGHTS, "wilson_score", upper_bound
    )
    return score_bounds.filter(F.col("upper_bound") < threshold)


def compute_confidence_sensitivity(score_details: DataFrame, n: int = 10) -> DataFrame:
    """Compute the mean score and top-`n` overlap with the default ranking per station and confidence level."""
    valid_weights = score_details.filter(
        "positive_weight >= 0 AND negative_weight >= 0"
    ).select(*TRACK_KEY, *_WEIGHTS)
    score_structs = [
        F.struct(
            F.lit(level).alias("confidence_pct"),
            wilson_lower_bound(*map(F.col, _WEIGHTS), z).alias("score"),
        )
        for level, z in Z_BY_CONFIDENCE.items()
    ]
    scores = materialize(valid_weights, "weights").select(
        *TRACK_KEY, F.inline(F.array(*score_structs))
    )
    level_key = [*STATION_KEY, "confidence_pct"]
    in_default_top = F.bool_or(F.col("confidence_pct") == DEFAULT_CONFIDENCE).over(
        Window.partitionBy(*TRACK_KEY)
    )
    top_n_overlap = (
        top_n_per_group(scores, level_key, ranking_order("score"), n, "place")
        .withColumn("in_default_top", in_default_top)
        .groupBy(*level_key)
        .agg(F.count_if("in_default_top").cast("int").alias("top_ten_shared"))
    )
    mean_scores = scores.groupBy(*level_key).agg(
        F.count("*").alias("scored_tracks"), F.avg("score").alias("mean_score")
    )
    return mean_scores.join(top_n_overlap, level_key)


def backtest(
    tracks: DataFrame, events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute skip and like rates over an inclusive date range, by group and score band of width 0.1."""
    event_types = {"plays": "play", "skips": "skip", "likes": "like"}
    event_counts = (
        filter_valid_events(events)
        .filter(utc_date("event_time").between(start_date, end_date))
        .select("event_id", *TRACK_KEY, "event_type")
        .distinct()
        .groupBy(*TRACK_KEY)
        .agg(
            *[
                F.expr(f"count_if(event_type = '{event_type}') AS {name}")
                for name, event_type in event_types.items()
            ]
        )
    )
    score_band = f"int(least(floor(CAST(wilson_score AS decimal({SCORE_DECIMALS + 1}, {SCORE_DECIMALS})) * 10), 9))"
    return (
        tracks.filter(is_valid_score())
        .selectExpr(*TRACK_KEY, f"{score_band} AS score_band")
        .join(event_counts, list(TRACK_KEY), "left")
        .groupBy("group_id", "score_band")
        .agg(
            F.count("*").alias("tracks"),
            *[sum_or_zero(name).alias(name) for name in event_types],
        )
        .withColumns(
            {
                "skip_rate": F.try_divide("skips", "plays"),
                "like_rate": F.try_divide("likes", "plays"),
            }
        )
    )


def compute_score_quantiles(
    state: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of each group's valid scores with mergeable sketches. Rank error is at most n/accuracy."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        state.filter(is_valid_score())
        .groupBy("group_id")
        .agg(
            F.count("*").alias("scored_rows"),
            F.percentile_approx("wilson_score", fractions, accuracy).alias("score"),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "group_id", "scored_rows", F.inline(F.arrays_zip("percentile", "score"))
        )
        .select("group_id", "percentile", "scored_rows", "score")
    )
