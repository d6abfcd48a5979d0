"""Clean daily counts for use by rebuilds, reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import all_not_null
from spintally.model import DAILY, METRICS, USER_KEY


def filter_complete_rows(counts: DataFrame, grain: str = DAILY) -> DataFrame:
    """Return the count rows at `grain` whose four IDs and date are all non-null."""
    return counts.filter(
        (F.col("date_type") == grain) & all_not_null([*USER_KEY, "startdate"])
    )


def get_daily_activity(counts: DataFrame) -> DataFrame:
    """Return complete daily rows with the columns plays, skips, likes, dislikes and shares.

    Null and negative counts become 0. Duplicate rows are kept and count towards totals. Supports streaming input.
    """
    metric_exprs = [
        f"greatest({metric.count_column}, 0) AS {metric.name}" for metric in METRICS
    ]
    return filter_complete_rows(counts).selectExpr(
        *USER_KEY, "startdate", *metric_exprs
    )
