"""Recommend tracks that a listener has not heard yet and is likely to play.

On radio, station choice signals preference. Each listener-station-track path is scored as the station's share
of the listener's attention times the track's share of the station's airplay. A track's affinity is the maximum
score over its paths. Both shares are computed from recent plays and feedback. The group's popularity chart
adds a low-weight fallback path to every track.

A station or chart ranks its tracks the same way for all listeners. Each path is first scanned to depth `n`,
and further only while its next track could still enter the listener's top `n` (the threshold algorithm of
Fagin, Lotem and Naor, PODS 2001). The result is the exact top `n` of all tracks in the group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.model import GROUP_TRACK_KEY, LISTENER_KEY, STATION_KEY, USER_KEY
from spintally.operators.activity import get_daily_activity
from spintally.operators.joins import join_lookup, broadcast_join_if_small
from spintally.operators.ranking import leading_rows, with_group_rank, top_n_per_group
from spintally.session import run_in_parallel, rebind_to_session, shuffle_partitions
from spintally.sources.scratch import IterationCheckpointer, materialize
from spintally.sources.sizing import with_bounded_tasks

HALF_LIFE_DAYS = 21

# The weight of each feedback signal, and the weight of popularity relative to a listener's own preferences.
_FEEDBACK_WEIGHTS = {
    "plays": 1.0,
    "skips": -0.25,
    "likes": 1.0,
    "dislikes": -0.5,
    "shares": 1.0,
}
_POPULARITY_WEIGHT = 1e-4

# Interest is stored as fixed-point integers, so that sums and ties do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000

# A rotation is a ranked track list. Each station has one, and the group's popularity chart is treated as another.
_ROTATION_KEY = (*STATION_KEY, "is_chart")
_DEPTH_GROWTH_FACTOR = 16

# `bar` is the listener's threshold: the lowest affinity in their current top `n`, or null if they have fewer tracks.
_MEETS_THRESHOLD_SQL = "bar IS NULL OR attention * share >= bar"


def recommend_tracks(counts: DataFrame, cutoff: date, n: int = 10) -> DataFrame:
    """Recommend up to `n` tracks per listener that their group had played by `cutoff` but they had not."""
    interest = materialize(
        compute_interest_weights(with_bounded_tasks(counts), cutoff), "interest"
    )
    return rebind_to_session(recommend_unheard_tracks(interest, n), counts.sparkSession)


def compute_interest_weights(counts: DataFrame, cutoff: date) -> DataFrame:
    """Compute a positive `weight` from log-scaled, time-decayed feedback for each key with at least one play."""
    feedback_score = F.expr(
        " + ".join(f"{weight}D * {name}" for name, weight in _FEEDBACK_WEIGHTS.items())
    )
    decay = F.pow(0.5, F.datediff(F.lit(cutoff), "startdate") / HALF_LIFE_DAYS)
    weight = (
        F.sum(
            F.floor(
                F.log1p(F.greatest(feedback_score, F.lit(0.0)))
                * decay
                * _FIXED_POINT_SCALE
            )
        )
        + 1
    )
    return (
        get_daily_activity(counts)
        .filter(F.col("startdate") <= cutoff)
        .groupBy(*USER_KEY)
        .agg(weight.alias("weight"), F.max("plays").alias("most_plays"))
        .filter("most_plays > 0")
        .drop("most_plays")
    )


def recommend_unheard_tracks(interest: DataFrame, n: int) -> DataFrame:
    """Return each listener's top `n` unheard tracks by affinity, given the output of `compute_interest_weights`."""
    spark = interest.sparkSession
    heard = interest.select(*LISTENER_KEY, "track_id")
    top_n_checkpointer = IterationCheckpointer(spark, "recommendations")
    path_checkpointer = IterationCheckpointer(spark, "paths")
    station_rotations, charts, paths = run_in_parallel(
        spark,
        lambda: _build_station_rotations(interest),
        lambda: _build_charts(heard),
        lambda: path_checkpointer.store(_build_listener_paths(interest)),
    )
    rotations = station_rotations.unionByName(charts)
    top_n = None
    scanned_depth = 0
    depth = n
    while top_n is None or not paths.isEmpty():
        new_candidates = _find_candidate_tracks(paths, rotations, scanned_depth, depth)
        candidates = (
            new_candidates
            if top_n is None
            else new_candidates.unionByName(top_n.drop("track_rank"))
        )
        max_affinities = candidates.groupBy(*heard.columns).agg(
            F.max("affinity").alias("affinity")
        )
        unheard = max_affinities.join(heard, heard.columns, "left_anti")
        order = [F.desc("affinity"), F.asc("track_id")]
        top_n = top_n_checkpointer.store(
            top_n_per_group(unheard, LISTENER_KEY, order, n, "track_rank")
        )
        paths = path_checkpointer.store(
            _prune_paths(paths, rotations.filter(F.col("place") == depth + 1), top_n, n)
        )
        scanned_depth = depth
        depth = depth * _DEPTH_GROWTH_FACTOR
    return top_n.select(*LISTENER_KEY, "track_rank", "track_id", "affinity")


def _build_listener_paths(interest: DataFrame) -> DataFrame:
    """Build each listener's attention-weighted station paths and a chart path with attention 1. `bar` starts null."""
    station_paths = _normalize_weights(
        interest, LISTENER_KEY, "station_id", "attention"
    ).withColumn("is_chart", F.lit(False))
    chart_paths = (
        interest.select(*LISTENER_KEY).distinct().selectExpr("*", "0L", "1D", "true")
    )
    return station_paths.union(chart_paths).withColumn(
        "bar", F.lit(None).cast("double")
    )


def _build_station_rotations(interest: DataFrame) -> DataFrame:
    airplay = _normalize_weights(interest, STATION_KEY, "track_id", "share")
    rotations = with_group_rank(
        airplay, STATION_KEY, [F.desc("share"), F.asc("track_id")], "place"
    )
    return rotations.withColumn("is_chart", F.lit(False))


def _build_charts(heard: DataFrame) -> DataFrame:
    listener_counts = heard.groupBy(*GROUP_TRACK_KEY).agg(
        F.count_distinct("user_id").alias("listeners")
    )
    return with_group_rank(
        listener_counts, ["group_id"], [F.desc("listeners"), F.asc("track_id")], "place"
    ).selectExpr(
        *GROUP_TRACK_KEY,
        "0L AS station_id",
        "true AS is_chart",
        "place",
        f"{_POPULARITY_WEIGHT}D / place AS share",
    )


def _find_candidate_tracks(
    paths: DataFrame, rotations: DataFrame, scanned_depth: int, depth: int
) -> DataFrame:
    """Return each path's tracks ranked in (`scanned_depth`, `depth`] that meet the listener's threshold."""
    repartitioned = paths.repartition(
        shuffle_partitions(paths.sparkSession), *LISTENER_KEY, "station_id"
    )
    tracks_in_range = rotations.filter(F.col("place").between(scanned_depth + 1, depth))
    paths_with_depth = repartitioned.withColumn("depth", F.lit(depth).cast("long"))
    candidates = leading_rows(
        paths_with_depth,
        tracks_in_range,
        _ROTATION_KEY,
        "depth",
        "place",
        scanned_depth,
    )
    return candidates.filter(_MEETS_THRESHOLD_SQL).selectExpr(
        *LISTENER_KEY, "track_id", "attention * share AS affinity"
    )


def _prune_paths(
    paths: DataFrame, next_tracks: DataFrame, top_n: DataFrame, n: int
) -> DataFrame:
    """Keep the paths whose next track meets the listener's threshold, or whose listener has fewer than `n` tracks."""
    thresholds = top_n.filter(F.col("track_rank") == n).select(
        *LISTENER_KEY, F.col("affinity").alias("bar")
    )
    with_next_share = broadcast_join_if_small(
        paths.drop("bar"), next_tracks.select(*_ROTATION_KEY, "share"), _ROTATION_KEY
    )
    with_threshold = join_lookup(with_next_share, thresholds, LISTENER_KEY, "left")
    return with_threshold.filter(_MEETS_THRESHOLD_SQL).select(paths.columns)


def _normalize_weights(
    interest: DataFrame, group_key: Sequence[str], part: str, name: str
) -> DataFrame:
    subtotals = interest.groupBy(*group_key, part).agg(F.sum("weight").alias("weight"))
    totals = subtotals.groupBy(*group_key).agg(F.sum("weight").alias("whole"))
    return join_lookup(subtotals, totals, group_key).selectExpr(
        *group_key, part, f"weight / whole AS {name}"
    )
