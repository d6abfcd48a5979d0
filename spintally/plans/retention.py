"""Data retention jobs: score history, erasure of inactive listeners, and storage reporting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructType

from spintally.functions.columns import is_distinct_sql, sum_or_zero
from spintally.functions.periods import in_last_days
from spintally.model import (
    COUNT_COLUMNS,
    COUNT_KEY,
    STATE_TABLES,
    TRACK_KEY,
    bigint_fields,
    fields,
)
from spintally.operators.joins import broadcast_join_if_small, union_all
from spintally.plans.daily import folder_labels
from spintally.settings import RunSettings
from spintally.sources.schemas import empty_dataframe
from spintally.sources.scratch import materialize
from spintally.sources.snapshots import SnapshotStore
from spintally.sources.stored import NULL_PARTITION, PartitionLayout, StoredTable

# `latest_score` is an open version's most recent score, which may have drifted from its initial score.
_VERSION_SCHEMA = StructType(
    bigint_fields(*TRACK_KEY)
    + fields(DateType(), "valid_from", "valid_to")
    + fields(DoubleType(), "wilson_score", "latest_score")
)


class IncompleteErasureError(RuntimeError):
    """Raised when listeners were erased from the tables but may remain in superseded `folders` of earlier runs."""

    def __init__(self, folders: Sequence[str]) -> None:
        super().__init__(
            f"remove these superseded folders to complete the erasure: {', '.join(folders)}"
        )
        self.folders = folders


class ScoreHistory:
    """SCD Type 2 history of station track scores. Versions span valid_from up to valid_to, which is null if open.

    The table is partitioned by valid_to, so adding a date reads and rewrites only the open versions.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.stored = StoredTable(
            spark, location, _VERSION_SCHEMA, PartitionLayout("valid_to")
        )

    def read(self) -> DataFrame:
        return self.stored.read().drop("latest_score")

    def add(self, tracks: DataFrame, run_date: date) -> None:
        """Merge a date's track rows and close versions of missing keys. No-op if this or a later date is loaded."""
        scores = tracks.selectExpr(
            *TRACK_KEY, "wilson_score AS score", "true AS present"
        )
        changed = f"valid_from IS NULL OR present IS NULL OR {is_distinct_sql('wilson_score', 'latest_score', 'score')}"
        is_changed = F.expr(changed)
        effective_date = F.lit(run_date)
        null_date = F.lit(None).cast("date")
        old = F.struct(
            "valid_from",
            F.when(is_changed, effective_date),
            "wilson_score",
            F.when(~is_changed, F.col("score")),
        )
        new = F.struct(
            F.when(is_changed & F.col("present"), effective_date),
            null_date,
            "score",
            "score",
        )
        version_type = StructType(_VERSION_SCHEMA.fields[len(TRACK_KEY) :])
        joined = self.stored.read([NULL_PARTITION]).join(
            scores, list(TRACK_KEY), "full"
        )
        versions = joined.select(
            *TRACK_KEY,
            F.inline(F.array(old.cast(version_type), new.cast(version_type))),
        )
        progress = {"run_date": run_date.toordinal()}
        self.stored.replace(
            [NULL_PARTITION], versions.filter("valid_from IS NOT NULL"), progress
        )


def erase_inactive_listeners(
    counts: StoredTable,
    user_tables: Sequence[StoredTable],
    events: DataFrame,
    settings: RunSettings,
    retention_days: int,
) -> None:
    """Erase the listeners who have no event and no count row within the retention period, in any group.

    Their rows are deleted from `user_tables`. Their count rows are aggregated under a null user_id to preserve
    track totals; only the affected partitions are rewritten. An interrupted run is safe to retry.

    Raises `IncompleteErasureError` at the end if earlier runs have left superseded folders.
    """
    recent = counts.read().filter(in_last_days(retention_days, settings))
    active = recent.select("user_id").union(events.select("user_id")).distinct()
    all_users = (
        union_all(table.read().select("user_id") for table in (counts, *user_tables))
        .dropna()
        .distinct()
    )
    inactive = materialize(
        all_users.join(active, "user_id", "left_anti").withColumn(
            "erased", F.lit(True)
        ),
        "erased",
    )
    if not inactive.isEmpty():
        for table in user_tables:
            table.overwrite(
                broadcast_join_if_small(
                    table.read(), inactive, ["user_id"], "left_anti"
                )
            )
        partitions = counts.partitions_of(
            broadcast_join_if_small(counts.read(), inactive, ["user_id"], "left_semi")
        )
        flagged = broadcast_join_if_small(
            counts.read(partitions), inactive, ["user_id"], "left"
        )
        anonymized = flagged.filter("erased").withColumn(
            "user_id", F.lit(None).cast("long")
        )
        aggregated = anonymized.groupBy(*COUNT_KEY).agg(
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
        )
        counts.replace(
            partitions,
            flagged.filter("erased IS NULL").drop("erased").unionByName(aggregated),
        )
    if remaining_folders := [
        folder for table in (counts, *user_tables) for folder in table.expire()
    ]:
        raise IncompleteErasureError(remaining_folders)


def storage_report(snapshots: SnapshotStore) -> DataFrame:
    """Summarize the state rows in all of a store's folders, published or not, by table, run date and group."""
    spark, reports = snapshots.spark, []
    folders_by_date = {
        run_date: snapshots.day(run_date).folders() for run_date in snapshots.dates()
    }
    for table in STATE_TABLES:
        dfs = [
            empty_dataframe(spark, table.schema).withColumn(
                "run_date", F.lit(None).cast("date")
            )
        ]
        for run_date, labels_by_path in folders_by_date.items():
            if paths := [
                path
                for path, label in labels_by_path.items()
                if label in folder_labels(table)
            ]:
                dfs.append(
                    spark.read.schema(table.schema)
                    .parquet(*paths)
                    .withColumn("run_date", F.lit(run_date))
                )
        summary = (
            union_all(dfs)
            .groupBy("run_date", "group_id")
            .agg(
                F.count("*").alias("row_count"),
                F.expr("count_if(stamp_date = run_date) AS stamped_rows"),
                sum_or_zero("current_month_plays").alias("month_plays"),
            )
        )
        reports.append(summary.select(F.lit(table.name).alias("table_name"), "*"))
    return union_all(reports)
