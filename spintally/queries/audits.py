"""Data quality audits of the daily job's five input tables and its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.analytics import input_audits, reconciliation
from spintally.model import COUNTS, JOB_TABLES, STATE_TABLES, TRACK_STATE, USER_STATE
from spintally.operators.joins import union_all
from spintally.operators.keys import find_duplicate_keys
from spintally.plans.daily import REFRESH_USERS, preview_rollover
from spintally.plans.zero_fill import both_forms
from spintally.queries.base import (
    SETTINGS,
    Source,
    load_tables,
    read,
    load_tables_with_bounded_splits,
)
from spintally.session import rebind_to_session
from spintally.settings import RunSettings
from spintally.sources.scratch import materialize
from spintally.sources.sizing import materialize_bounded


def repeated_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys in the five tables, which would cause double counting or join fan-out."""
    return union_all(
        find_duplicate_keys(read(spark, source, table), table) for table in JOB_TABLES
    )


def join_coverage_audit(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Count the unmatched rows that each join in the daily job skips."""
    return input_audits.compute_join_coverage(load_tables(spark, source), settings)


def state_freshness_report(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Count state rows that are due for rollover, up to date, or permanently stuck with a null stamp date."""
    return union_all(
        input_audits.summarize_freshness(read(spark, source, table), table, settings)
        for table in STATE_TABLES
    )


def state_rule_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find state rows with null or negative counters, a week counter above the month's, or a score out of range."""
    return union_all(
        input_audits.find_rule_violations(read(spark, source, table), table)
        for table in STATE_TABLES
    )


def count_quality_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the counts by date to reveal missing, duplicated or corrupt deliveries."""
    return materialize_bounded(
        input_audits.summarize_count_quality(
            load_tables_with_bounded_splits(spark, source).read(COUNTS)
        ),
        "quality",
    )


def frozen_rows_inflation(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Measure how much user rows left stale by the rollover inflate each track's monthly plays and listeners."""
    users = preview_rollover(load_tables(spark, source), settings, REFRESH_USERS).read(
        USER_STATE
    )
    return reconciliation.compute_stale_play_share(users, settings)


def user_counter_drift(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Find stored user counters that do not match the daily counts as of each row's stamp date."""
    return reconciliation.find_counter_drift(
        read(spark, source, USER_STATE), read(spark, source, COUNTS), settings
    )


def track_user_state_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Find track rows that do not match their user rows; the two tables are not updated in one transaction."""
    return reconciliation.reconcile_tracks_with_users(
        read(spark, source, TRACK_STATE), read(spark, source, USER_STATE)
    )


def weekly_rows_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Find weekly count rows that do not equal the sum of their daily rows."""
    return reconciliation.reconcile_weekly_with_daily(read(spark, source, COUNTS))


def variant_parity_report(
    spark: SparkSession, source: Source, settings: RunSettings = SETTINGS
) -> DataFrame:
    """Report what switching to the zero-fill variant of the job would drop or change, by table and group."""
    baseline, zero_filled = both_forms(
        load_tables_with_bounded_splits(spark, source), settings
    )
    reports = {
        grain: reconciliation.compare_rollover_variants(
            baseline.read(table), zero_filled[table], table
        )
        for grain, table in (("user", USER_STATE), ("track", TRACK_STATE))
    }
    combined = union_all(
        report.select(F.lit(grain).alias("grain"), "*")
        for grain, report in reports.items()
    )
    return rebind_to_session(materialize(combined, "parity"), spark)
