"""Model queries. Each predictive model holds out the last full days before the run date for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spintally.model import COUNTS
from spintally.models import forecast, lapse, recommendations, segments, skips
from spintally.queries.base import (
    SETTINGS,
    Source,
    read,
    load_tables_with_bounded_splits,
)
from spintally.settings import RunSettings


def learned_skip_score(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Return the predicted skip probability and actual skips for every key played in the last full week."""
    counts = load_tables_with_bounded_splits(spark, source).read(COUNTS)
    return skips.predict_skips(counts, settings.days_back(skips.HORIZON_DAYS + 1))


def track_recommendations(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Recommend ten unheard tracks per listener, using only data from before the last full week."""
    counts = load_tables_with_bounded_splits(spark, source).read(COUNTS)
    return recommendations.recommend_tracks(
        counts, settings.days_back(settings.week_days + 1)
    )


def listener_lapse_model(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Return each monthly listener's predicted churn probability and actual outcome for the last two weeks."""
    return lapse.predict_lapses(
        read(spark, source, COUNTS), settings.days_back(lapse.HORIZON_DAYS + 1)
    )


def listener_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster listeners into five segments by their skip, like, dislike and share behavior."""
    return segments.segment_listeners(read(spark, source, COUNTS))


def week_plays_forecast(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Return each station track's forecast and actual plays for the last full week."""
    return forecast.forecast_week(
        read(spark, source, COUNTS), settings.days_back(forecast.HORIZON_DAYS + 1)
    )
