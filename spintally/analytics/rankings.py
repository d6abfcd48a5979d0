"""Station rankings, personalized playlists and charts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import ranking_order, is_valid_score
from spintally.functions.periods import in_window_ending
from spintally.model import (
    GROUP_TRACK_KEY,
    STATION_KEY,
    STATION_LISTENER_KEY,
    TRACK_KEY,
    USER_KEY,
)
from spintally.operators.activity import get_daily_activity
from spintally.operators.joins import join_lookup
from spintally.operators.ranking import leading_rows, with_group_rank, top_n_per_group
from spintally.settings import RunSettings


def get_top_tracks(tracks: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` tracks per station by score, ignoring invalid scores."""
    output_columns = (
        "track_id",
        "wilson_score",
        "current_week_plays",
        "current_month_users",
    )
    scored_tracks = tracks.filter(is_valid_score()).select(
        *STATION_KEY, *output_columns
    )
    top_tracks = top_n_per_group(
        scored_tracks, STATION_KEY, ranking_order("wilson_score"), n, "track_rank"
    )
    return top_tracks.select(*STATION_KEY, "track_rank", *output_columns)


def build_playlists(tracks: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` tracks per listener and station, ranked by station score plus listener score.

    Every station track with a valid score is eligible unless the listener has disliked it. A listener
    score can only increase the blended score, so candidates are pruned to the listener's own rows and
    the station's top `n`, plus one extra track per dislike. The result is still exact.
    """
    scored_tracks = tracks.filter(is_valid_score()).selectExpr(
        *TRACK_KEY, "wilson_score AS station_score"
    )
    ranked_tracks = with_group_rank(
        scored_tracks, STATION_KEY, ranking_order("station_score"), "place"
    )
    feedback = users.select(
        *USER_KEY,
        F.when(is_valid_score(), F.col("wilson_score")).alias("own_score"),
        (F.col("total_dislikes") > 0).alias("disliked"),
    )
    candidate_limits = feedback.groupBy(*STATION_LISTENER_KEY).agg(
        (F.count_if("disliked") + n).alias("depth")
    )
    station_candidates = leading_rows(
        candidate_limits, ranked_tracks, STATION_KEY, "depth", "place"
    ).drop("place")
    listener_candidates = join_lookup(feedback, ranked_tracks.drop("place"), TRACK_KEY)
    candidates = (
        listener_candidates.unionByName(station_candidates, allowMissingColumns=True)
        .groupBy(*USER_KEY)
        .agg(
            F.expr("max(station_score) + coalesce(max(own_score), 0) AS blended_score"),
            F.count_if("disliked").alias("dislikes"),
        )
        .filter("dislikes = 0")
    )
    top_tracks = top_n_per_group(
        candidates,
        STATION_LISTENER_KEY,
        ranking_order("blended_score"),
        n,
        "track_rank",
    )
    return top_tracks.select(
        *STATION_LISTENER_KEY, "track_rank", "track_id", "blended_score"
    )


def build_weekly_chart(counts: DataFrame, end_date: date, n: int = 100) -> DataFrame:
    """Return each group's top `n` tracks by listeners for the week ending on `end_date`, with prior-week ranks."""
    weekly_totals = (
        get_daily_activity(counts)
        .filter(in_window_ending(14, end_date) & (F.col("plays") > 0))
        .groupBy(*GROUP_TRACK_KEY, in_window_ending(7, end_date).alias("is_chart_week"))
        .agg(
            F.count_distinct("user_id").alias("listeners"),
            F.sum("plays").alias("plays"),
        )
    )
    sort_order = [F.desc("listeners"), F.desc("plays"), F.asc("track_id")]
    ranks = with_group_rank(
        weekly_totals, ["group_id", "is_chart_week"], sort_order, "place"
    )
    previous_ranks = ranks.filter("NOT is_chart_week").selectExpr(
        *GROUP_TRACK_KEY, "place AS previous_rank"
    )
    return (
        ranks.filter(F.col("is_chart_week") & (F.col("place") <= n))
        .join(previous_ranks, list(GROUP_TRACK_KEY), "left")
        .selectExpr(
            "group_id",
            "int(place) AS chart_rank",
            "track_id",
            "listeners",
            "plays",
            "previous_rank",
        )
    )


def find_rank_movers(
    old_tracks: DataFrame, new_tracks: DataFrame, n: int = 10
) -> DataFrame:
    """Return tracks that entered or left their station's top `n`, with old and new ranks even beyond `n`."""
    snapshots = (
        old_tracks.selectExpr(*TRACK_KEY, "wilson_score", "false AS is_new")
        .union(new_tracks.selectExpr(*TRACK_KEY, "wilson_score", "true"))
        .filter(is_valid_score())
    )
    was_top_n, is_top_n = (
        f"coalesce({rank} <= {n}, false)" for rank in ("old_rank", "new_rank")
    )
    return (
        with_group_rank(
            snapshots, [*STATION_KEY, "is_new"], ranking_order("wilson_score"), "place"
        )
        .groupBy(*TRACK_KEY)
        .agg(
            F.expr("max(IF(is_new, NULL, place)) AS old_rank"),
            F.expr("max(IF(is_new, place, NULL)) AS new_rank"),
        )
        .filter(f"{was_top_n} <> {is_top_n}")
        .selectExpr(
            *TRACK_KEY,
            f"IF({is_top_n}, 'entered', 'left') AS movement",
            "old_rank",
            "new_rank",
        )
    )


def find_trending_tracks(
    tracks: DataFrame, settings: RunSettings, min_lift: int = 2, min_listeners: int = 3
) -> DataFrame:
    """Return up-to-date track rows whose daily play rate this week is at least `min_lift` times the baseline.

    The baseline is the rest of the month, with add-one smoothing to keep the lift of new tracks finite.
    """
    week_days = settings.week_days
    baseline_days = settings.month_days - settings.week_days
    week_plays = F.col("current_week_plays")
    baseline_plays = F.col("current_month_plays") - week_plays + 1
    return tracks.filter(
        (F.col("stamp_date") == settings.run_date)
        & (F.col("current_week_users") >= min_listeners)
        & (baseline_plays >= 1)
        & (week_plays * baseline_days >= baseline_plays * week_days * min_lift)
    ).select(
        *TRACK_KEY,
        "current_week_plays",
        "current_month_plays",
        "current_week_users",
        ((week_plays / week_days) / (baseline_plays / baseline_days)).alias("lift"),
    )
