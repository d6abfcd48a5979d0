"""Ranking and score validation queries over the state produced by the run date's rollover."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spintally.analytics import rankings, score_checks
from spintally.model import (
    COUNTS,
    EVENTS,
    TRACK_STATE,
    TRACK_TOTALS,
    USER_STATE,
    USER_TOTALS,
)
from spintally.operators.scoring import TRACK_SCORE, explain_scores
from spintally.plans.daily import (
    REFRESH_TRACKS,
    REFRESH_USERS,
    SCORE_TRACKS,
    SCORE_USERS,
    preview_rollover,
)
from spintally.plans.maintenance import publish_for_date
from spintally.queries.base import (
    SETTINGS,
    Source,
    Workspace,
    load_tables,
    read,
    load_tables_with_bounded_splits,
)
from spintally.session import rebind_to_session
from spintally.settings import RunSettings
from spintally.sources.buckets import BucketSpec
from spintally.sources.scratch import materialize
from spintally.sources.sizing import (
    with_bounded_tasks,
    materialize_bounded,
    estimate_partition_count,
)
from spintally.sources.tables import Tables


def station_top_tracks(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = SETTINGS,
    home: str | None = None,
) -> DataFrame:
    """Publish each station's top 20 tracks for the run date."""
    workspace = Workspace(spark, source, home)
    top_tracks = rankings.get_top_tracks(_scored_tracks(workspace.tables(), settings))
    return publish_for_date(
        top_tracks, workspace.folder("top_tracks"), settings.run_date
    )


def listener_station_playlist(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Build a ten-track playlist per listener and station, ranked by station score plus listener score."""
    tables = load_tables_with_bounded_splits(spark, source)
    buckets = BucketSpec(
        estimate_partition_count(tables.read(USER_STATE)), USER_TOTALS.key
    )
    tables = preview_rollover(
        tables.rearranged(USER_STATE, buckets.stored),
        settings,
        REFRESH_USERS,
        SCORE_USERS,
    )
    users = rebind_to_session(
        materialize(
            buckets.kept_in_joins(with_bounded_tasks(tables.read(USER_STATE))), "users"
        ),
        spark,
    )
    tables = tables.with_rows(USER_STATE, users, tables.origin(USER_STATE))
    tracks = preview_rollover(tables, settings, REFRESH_TRACKS, SCORE_TRACKS).read(
        TRACK_STATE
    )
    return materialize_bounded(
        rankings.build_playlists(with_bounded_tasks(tracks), users), "playlists"
    )


def group_track_chart(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Return each group's top 100 tracks for the last seven full days, with their previous week's rank."""
    return rankings.build_weekly_chart(
        read(spark, source, COUNTS), settings.days_back(1)
    )


def station_rank_movers(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Return the tracks that enter or leave each station's top ten as a result of the rollover."""
    tables = load_tables(spark, source)
    return rankings.find_rank_movers(
        tables.read(TRACK_STATE), _scored_tracks(tables, settings)
    )


def trending_tracks(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Return station tracks whose daily play rate this week is at least twice that of the rest of the month."""
    refreshed = preview_rollover(
        load_tables(spark, source), settings, REFRESH_USERS, REFRESH_TRACKS
    )
    return rankings.find_trending_tracks(refreshed.read(TRACK_STATE), settings)


def rotation_drop_candidates(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Return station tracks whose score confidence interval is entirely below 0.5."""
    return score_checks.find_low_scoring_tracks(
        _explained_tracks(load_tables(spark, source), settings), settings.z
    )


def score_confidence_sensitivity(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Measure how each station's top ten varies across the 90%, 95% and 99% confidence levels."""
    return score_checks.compute_confidence_sensitivity(
        _explained_tracks(load_tables(spark, source), settings)
    )


def score_backtest(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Backtest the run date's track scores against the following week's skips and likes."""
    tables = load_tables(spark, source)
    start_date, end_date = (
        settings.run_date + timedelta(days=days) for days in (1, settings.week_days)
    )
    return score_checks.backtest(
        _scored_tracks(tables, settings), tables.read(EVENTS), start_date, end_date
    )


def approx_score_quantiles(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Compute listener score percentiles per group, for setting thresholds and detecting drift."""
    tables = preview_rollover(
        load_tables(spark, source), settings, REFRESH_USERS, SCORE_USERS
    )
    return score_checks.compute_score_quantiles(tables.read(USER_STATE))


def _scored_tracks(tables: Tables, settings: RunSettings) -> DataFrame:
    return preview_rollover(
        tables, settings, REFRESH_USERS, REFRESH_TRACKS, SCORE_TRACKS
    ).read(TRACK_STATE)


def _explained_tracks(tables: Tables, settings: RunSettings) -> DataFrame:
    tracks = preview_rollover(tables, settings, REFRESH_USERS, REFRESH_TRACKS).read(
        TRACK_STATE
    )
    return explain_scores(tracks, tables.read(TRACK_TOTALS), TRACK_SCORE, settings.z)
