"""Audience analytics: engagement, reach and listener overlap."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spintally.analytics import audience, graphs, reach
from spintally.functions.periods import in_last_days
from spintally.model import COUNTS, GROUP_TRACK_KEY, USER_TOTALS
from spintally.queries.base import (
    SETTINGS,
    Source,
    Workspace,
    read,
    load_tables_with_bounded_splits,
)
from spintally.settings import RunSettings
from spintally.sources.sizing import materialize_bounded


def engagement_rollup(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Roll up monthly activity, distinct listeners and skip rate by station, by group and overall."""
    return audience.compute_engagement(read(spark, source, COUNTS), settings)


def active_listeners_by_day(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Count daily, weekly, monthly, new and returning listeners per group for each day of the year to date."""
    return audience.count_active_listeners(
        read(spark, source, COUNTS), _start_of_year(settings), settings
    )


def window_slide_deltas(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Compute the last full day's change in each track's rolling plays and listeners, omitting unchanged tracks."""
    return audience.compute_rolling_deltas(
        read(spark, source, COUNTS), settings.days_back(1), settings
    )


def track_fatigue_curve(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Compute the skip rate by how often the listener played the track in the preceding month."""
    counts = load_tables_with_bounded_splits(spark, source).read(COUNTS)
    return materialize_bounded(
        audience.compute_fatigue_curve(counts, settings.month_days), "fatigue"
    )


def approx_heavy_tracks(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Find tracks with at least 0.5% of a group's monthly plays, to detect over-rotation and hot keys."""
    return audience.find_heavy_hitter_tracks(read(spark, source, COUNTS), settings)


def approx_track_listeners(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
) -> DataFrame:
    """Store a listener sketch per track and day, and estimate weekly and monthly listeners from the sketches."""
    work = Workspace(spark, source, home)
    sketches = reach.get_track_sketch_table(spark, work.folder("listener_summaries"))
    month_counts = work.read(COUNTS).filter(in_last_days(settings.month_days, settings))
    sketches.overwrite_partitions(
        reach.build_daily_sketches(month_counts, GROUP_TRACK_KEY)
    )
    return reach.estimate_track_reach(sketches.read(), settings)


def approx_rolling_audience(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Estimate each station's trailing monthly audience for each day of the year to date."""
    return reach.estimate_station_reach_by_day(
        read(spark, source, COUNTS), _start_of_year(settings), settings
    )


def similar_tracks(spark: SparkSession, source: Source) -> DataFrame:
    """Find each track's ten nearest neighbors by shared monthly listeners, as station rotation candidates."""
    return graphs.find_similar_tracks(read(spark, source, USER_TOTALS))


def station_audience_clusters(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Cluster stations that are linked, directly or transitively, by high monthly audience overlap."""
    return graphs.cluster_stations(read(spark, source, COUNTS), settings)


def track_graph_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each track's PageRank in the listener-track graph, to complement raw play counts."""
    return graphs.compute_track_pagerank(read(spark, source, USER_TOTALS))


def skip_bias_adjustment(spark: SparkSession, source: Source) -> DataFrame:
    """Adjust each track's skip rate for listener bias, so that frequent skippers do not penalize it."""
    return graphs.compute_adjusted_skip_rates(read(spark, source, USER_TOTALS))


def _start_of_year(settings: RunSettings) -> date:
    return settings.run_date.replace(month=1, day=1)
