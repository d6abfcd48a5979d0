"""Backfill the daily job over a date range and diff snapshots between dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.functions.columns import count_true, is_distinct_sql
from spintally.model import USER_STATE, Table
from spintally.plans.daily import get_run_signature, run_rollover
from spintally.plans.shared import with_bucketed_inputs
from spintally.settings import RunSettings, date_range
from spintally.sources.buckets import BucketSpec
from spintally.sources.snapshots import RunDay, SnapshotStore
from spintally.sources.tables import Tables


def backfill_rollovers(
    tables: Tables, snapshots: SnapshotStore, settings: RunSettings, end_date: date
) -> dict[date, RunDay]:
    """Roll over each date from the run date through `end_date` in order, using the previous date's snapshots.

    Dates already completed with the same inputs are skipped, so an interrupted backfill resumes where it
    stopped. Reprocessing a date changes the inputs of later dates, so those are reprocessed too.
    If the user state is bucketed, the counts and user totals are shuffled once for all dates.
    """
    bucket_spec = snapshots.buckets.get(USER_STATE)
    inputs = (
        with_bucketed_inputs(bucket_spec, tables, settings)
        if bucket_spec and end_date > settings.run_date
        else tables
    )
    runs_by_date, keys_checked = {}, False
    for run_date in date_range(settings.run_date, end_date):
        run = snapshots.day(run_date)
        if not (
            run.succeeded
            and run.basis
            == get_run_signature(snapshots.spark, tables, settings.on(run_date))
        ):
            run = run_rollover(
                inputs, snapshots, settings.on(run_date), check_keys=not keys_checked
            )
            keys_checked = run.succeeded
        runs_by_date[run_date] = run
        published = run.tables()
        tables = tables | published
        inputs = inputs | published
    return runs_by_date


def write_changeset(
    old_run: RunDay, new_run: RunDay, table: Table, output_path: str
) -> DataFrame:
    """Write the `diff_snapshots` result for two dates to a new folder, for a serving database to apply.

    Snapshots with the same bucketing are compared bucket by bucket, without a shuffle.
    """
    bucket_spec = BucketSpec.of(new_run.spark, new_run.location_of(table))
    changeset = diff_snapshots(
        old_run.tables().read(table), new_run.tables().read(table), table
    )
    (bucket_spec.kept_in_joins(changeset) if bucket_spec else changeset).write.parquet(
        output_path
    )
    return new_run.spark.read.schema(changeset.schema).parquet(output_path)


def diff_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame, table: Table
) -> DataFrame:
    """Return the rows of `new_snapshot` whose counters or score differ from `old_snapshot`, ignoring stamp dates.

    The output has all snapshot columns, followed by `changed_counters`, `old_month_plays` and `old_score`.
    Keys missing from the old snapshot are compared against nulls.
    """
    num_changed = count_true(
        is_distinct_sql(name, f"old.{name}", f"new.{name}") for name in table.counters()
    )
    score_changed = is_distinct_sql("wilson_score", "old_score", "wilson_score")
    return (
        new_snapshot.alias("new")
        .join(old_snapshot.alias("old"), list(table.key), "left")
        .select(
            "new.*",
            num_changed.alias("changed_counters"),
            F.col("old.current_month_plays").alias("old_month_plays"),
            F.col("old.wilson_score").alias("old_score"),
        )
        .filter(f"changed_counters > 0 OR {score_changed}")
    )
