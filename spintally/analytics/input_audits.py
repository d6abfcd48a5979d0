"""Data quality checks on the daily job's inputs, to catch bad data before it affects the counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import (
    all_not_null,
    count_true,
    is_valid_score,
    format_key,
    sum_or_zero,
)
from spintally.functions.periods import in_lookback, is_due_for_rollover
from spintally.model import (
    COUNT_COLUMNS,
    COUNTS,
    DAILY,
    GRAINS,
    LIFETIME_TOTALS,
    TRACK_KEY,
    TRACK_STATE,
    TRACK_TOTALS,
    USER_KEY,
    USER_STATE,
    USER_TOTALS,
    Table,
)
from spintally.operators.joins import union_all
from spintally.settings import RunSettings
from spintally.sources.tables import Tables


def compute_join_coverage(tables: Tables, settings: RunSettings) -> DataFrame:
    """Count total and unmatched left-side rows per group for each join in the daily job."""
    counts = tables.read(COUNTS).filter(in_lookback(settings))
    users = tables.read(USER_STATE)
    tracks = tables.read(TRACK_STATE)
    return union_all(
        [
            _count_join_matches(
                counts, users, USER_KEY, "counts_to_users", "users_to_counts"
            ),
            _count_join_matches(
                users, tracks, TRACK_KEY, "users_to_tracks", "tracks_to_users"
            ),
            _count_join_matches(
                tracks,
                tables.read(TRACK_TOTALS),
                TRACK_TOTALS.key,
                f"tracks_to_{TRACK_TOTALS.name}",
            ),
            _count_join_matches(
                users,
                tables.read(USER_TOTALS),
                USER_TOTALS.key,
                f"users_to_{USER_TOTALS.name}",
            ),
        ]
    )


def _count_join_matches(
    left: DataFrame,
    right: DataFrame,
    join_key: Sequence[str],
    label: str,
    reverse_label: str = "",
) -> DataFrame:
    """Count both sides per join key in one aggregation, which covers both directions and avoids join skew."""
    tagged_keys = left.selectExpr(*join_key, "true AS is_one").union(
        right.selectExpr(*join_key, "false")
    )
    key_counts = tagged_keys.groupBy(*join_key).agg(
        F.expr("count_if(is_one) AS ones"), F.expr("count_if(NOT is_one) AS others")
    )
    directions = [f"struct('{label}' AS link, ones AS own, others AS partners)"]
    if reverse_label:
        directions.append(
            f"struct('{reverse_label}' AS link, others AS own, ones AS partners)"
        )
    return (
        key_counts.select(
            "group_id",
            all_not_null(join_key).alias("complete"),
            F.expr(f"inline(array({', '.join(directions)}))"),
        )
        .filter("own > 0")
        .groupBy("link", "group_id")
        .agg(
            F.sum("own").alias("left_rows"),
            sum_or_zero("own", "partners = 0 OR NOT complete").alias("unmatched_rows"),
        )
    )


def summarize_freshness(
    state: DataFrame, table: Table, settings: RunSettings
) -> DataFrame:
    """Summarize a state table by group, `stamp_date` freshness and whether rows are due for rollover."""
    stamp_date = F.col("stamp_date")
    freshness = (
        F.when(stamp_date.isNull(), "missing")
        .when(stamp_date > settings.run_date, "future")
        .when(stamp_date == settings.run_date, "today")
        .when(stamp_date == settings.days_back(1), "yesterday")
        .otherwise("older")
    )
    return (
        state.groupBy(
            "group_id",
            freshness.alias("freshness"),
            is_due_for_rollover(settings).eqNullSafe(True).alias("due"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(current_day_plays > 0) AS rows_with_day_plays"),
            F.min(stamp_date).alias("oldest_stamp"),
        )
        .select(F.lit(table.name).alias("table_name"), "*")
    )


def find_rule_violations(state: DataFrame, table: Table) -> DataFrame:
    """Return one row per state row and violated rule, with the number of violating columns."""
    counter_columns = [*table.counters(), *LIFETIME_TOTALS]
    week_month_pairs = zip(table.counters("week"), table.counters("month"), strict=True)
    rules = {
        "null_counter": count_true(f"{column} IS NULL" for column in counter_columns),
        "negative_counter": count_true(f"{column} < 0" for column in counter_columns),
        "week_over_month": count_true(
            f"{week} > {month}" for week, month in week_month_pairs
        ),
        "score_out_of_range": F.when(~is_valid_score(), 1).otherwise(0),
    }
    return (
        state.select(
            *table.key,
            *[violation_count.alias(rule) for rule, violation_count in rules.items()],
        )
        .unpivot(list(table.key), list(rules), "rule", "columns_hit")
        .filter("columns_hit > 0")
        .select(
            F.lit(table.name).alias("table_name"),
            format_key(table.key).alias("key_text"),
            "rule",
            "columns_hit",
        )
    )


def summarize_count_quality(counts: DataFrame) -> DataFrame:
    """Count total rows and rows with each type of data quality issue per `startdate`."""
    conditions = {
        "row_count": "true",
        "daily_rows": f"date_type = '{DAILY}'",
        "unknown_type_rows": f"date_type IS NULL OR date_type NOT IN {GRAINS}",
        "null_id_rows": " OR ".join(f"{column} IS NULL" for column in USER_KEY),
        "null_count_rows": " OR ".join(f"{column} IS NULL" for column in COUNT_COLUMNS),
        "negative_rows": " OR ".join(f"{column} < 0" for column in COUNT_COLUMNS),
        "skips_over_plays_rows": "skips_count > streams_count",
    }
    return (
        counts.groupBy(*COUNTS.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("startdate")
        .agg(
            *[
                sum_or_zero("copies", condition).alias(name)
                for name, condition in conditions.items()
            ],
            sum_or_zero("copies - 1").alias("repeated_rows"),
        )
    )
