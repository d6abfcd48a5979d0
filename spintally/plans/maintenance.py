"""Repair, backfill and compaction jobs for the stored tables. Each returns the rows it wrote or moved."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from spintally.model import (
    COUNT_KEY,
    LIFETIME_TOTALS,
    TRACK_KEY,
    USER_KEY,
    Table,
    bigint_fields,
    fields,
)
from spintally.operators.activity import get_daily_activity
from spintally.operators.changes import restate_counters
from spintally.operators.joins import join_salted
from spintally.operators.rebuilds import (
    find_dormant_user_rows,
    is_compactable,
    build_missing_track_rows,
    build_missing_user_rows,
    aggregate_monthly_rows,
    recount_lifetime_totals,
    recompute_stuck_user_rows,
    upsert_totals,
)
from spintally.operators.trailing import aggregate_listener_days, trailing_totals
from spintally.operators.updates import update_from
from spintally.settings import RunSettings, date_range
from spintally.sources.scratch import materialize
from spintally.sources.sizing import with_bounded_tasks
from spintally.sources.stored import PartitionLayout, StoredTable

_HISTORY_SCHEMA = StructType(
    fields(DateType(), "as_of")
    + bigint_fields(
        *TRACK_KEY,
        "week_plays",
        "month_plays",
        "week_skips",
        "month_skips",
        "week_users",
        "month_users",
    )
)


def restate_late_changes(
    users: StoredTable, counts: DataFrame, changes: DataFrame, settings: RunSettings
) -> DataFrame:
    """Restate the week and month counters of user rows affected by corrections, regardless of stamp date."""
    stored = users.read()
    restated = restate_counters(counts, changes, settings).join(
        stored.select(*USER_KEY), list(USER_KEY)
    )
    restated = materialize(restated.dropDuplicates(list(USER_KEY)), "restated")
    users.overwrite(
        update_from(stored, restated.drop("month_plays_delta"), USER_KEY).rows()
    )
    return restated


def insert_missing_user_rows(
    users: StoredTable, counts: DataFrame, settings: RunSettings
) -> DataFrame:
    """Append a row for each key that has recent counts but no row. Existing files are not rewritten."""
    return _append_and_read_back(
        users, build_missing_user_rows(users.read(), counts, settings)
    )


def insert_missing_track_rows(
    tracks: StoredTable, users: DataFrame, settings: RunSettings
) -> DataFrame:
    """Append a row for each station track that has user rows but no track row. Existing files are not rewritten."""
    return _append_and_read_back(
        tracks, build_missing_track_rows(tracks.read(), users, settings)
    )


def repair_stuck_rows(
    users: StoredTable, counts: DataFrame, settings: RunSettings
) -> DataFrame:
    """Recompute the user rows that the rollover always skips, preserving their totals and scores."""
    stored = users.read()
    repaired = materialize(
        recompute_stuck_user_rows(stored, counts, settings).distinct(), "released"
    )
    users.overwrite(update_from(stored, repaired.drop("reason"), USER_KEY).rows())
    return repaired


def archive_dormant_rows(
    users: StoredTable, archive: StoredTable, counts: DataFrame, settings: RunSettings
) -> DataFrame:
    """Move dormant user rows to the archive.

    The user table checkpoints the last archive version whose rows it has deleted. If the job fails between
    the two writes, the next run only completes that move, so no row is lost or archived twice.
    """
    stored = users.read()
    checkpoint_version = users.progress("archive")
    if archive.version == checkpoint_version:
        archive.append(find_dormant_user_rows(stored, counts, settings))
    archived = archive.read(written_after=checkpoint_version)
    users.overwrite(
        stored.join(archived, list(USER_KEY), "left_anti"), {"archive": archive.version}
    )
    return archived


def compact_months(counts: StoredTable, settings: RunSettings) -> DataFrame:
    """Compact daily rows that the rollover no longer reads into monthly rows, rewriting only those months."""
    stored = counts.read()
    monthly = materialize(aggregate_monthly_rows(stored, settings), "monthly")
    compactable = stored.filter(is_compactable(settings))
    partitions = counts.partitions_of(
        compactable.select("startdate").union(monthly.select("startdate"))
    )
    non_compactable = counts.read(partitions).filter(
        ~F.coalesce(is_compactable(settings), F.lit(False))
    )
    retained = join_salted(
        non_compactable, monthly.select(*COUNT_KEY), COUNT_KEY, "left_anti"
    )
    counts.replace(partitions, retained.unionByName(monthly.drop("rows_replaced")))
    return monthly


def refresh_totals(
    totals: StoredTable, new_totals: DataFrame, table: Table
) -> DataFrame:
    """Upsert new monthly totals, leaving one row per key, and return the rows with their upsert outcome."""
    upserted = materialize(upsert_totals(totals.read(), new_totals, table), "totals")
    totals.overwrite(upserted)
    return upserted


def correct_lifetime_totals(
    state: StoredTable, counts: DataFrame, table: Table
) -> DataFrame:
    """Recompute and overwrite a state table's lifetime likes and dislikes, leaving other columns unchanged."""
    stored = state.read()
    recomputed = materialize(recount_lifetime_totals(stored, counts, table), "recount")
    state.overwrite(
        update_from(
            stored, recomputed.select(*table.key, *LIFETIME_TOTALS), table.key
        ).rows()
    )
    return recomputed


def open_history_table(spark: SparkSession, location: str) -> StoredTable:
    """Open the daily history table of track counters, partitioned by as_of."""
    return StoredTable(spark, location, _HISTORY_SCHEMA, PartitionLayout("as_of"))


def backfill_history(
    history: StoredTable, counts: DataFrame, start_date: date, settings: RunSettings
) -> DataFrame:
    """Compute track counters for each date from `start_date` to the run date, overwriting only those partitions."""
    dates = date_range(start_date, settings.run_date)
    in_range = F.col("startdate").between(
        start_date - timedelta(days=settings.month_days - 1), settings.run_date
    )
    metrics = ("plays", "skips")
    days = aggregate_listener_days(
        with_bounded_tasks(get_daily_activity(counts).filter(in_range)),
        TRACK_KEY,
        metrics,
    )
    history.replace(
        dates,
        trailing_totals(
            days, TRACK_KEY, settings.periods, metrics, (start_date, settings.run_date)
        ),
    )
    return history.read(dates)


def publish_for_date(df: DataFrame, location: str, run_date: date) -> DataFrame:
    """Write a result as the snapshot for `run_date`, overwriting any existing snapshot for that date."""
    snapshot = df.withColumn("run_date", F.lit(run_date))
    table = StoredTable(
        df.sparkSession, location, snapshot.schema, PartitionLayout("run_date")
    )
    table.replace([run_date], snapshot)
    return table.read([run_date]).drop("run_date")


def _append_and_read_back(table: StoredTable, df: DataFrame) -> DataFrame:
    previous_version = table.version
    table.append(df)
    return table.read(written_after=previous_version)
