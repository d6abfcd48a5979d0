"""Deduplicated logs and upsert tables that accept small, frequent batches without a full table rewrite."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spintally.model import bigint_fields
from spintally.sources.sizing import estimate_partition_count
from spintally.sources.stored import PartitionLayout, Partitions, Progress, StoredTable

# Column holding the table version in which a row was first written.
REVISION = "revision"

# Number of upsert table versions to retain, so readers can keep using the files of the version they opened.
READABLE_VERSIONS = 32

CombineFn = Callable[[DataFrame], DataFrame]


class _RevisionedTable:
    """A stored table that tags each row with the version that added it."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        layout: PartitionLayout | None,
    ) -> None:
        self.columns = schema.names
        self.stored = StoredTable(
            spark, location, StructType(schema.fields + bigint_fields(REVISION)), layout
        )

    def _revised(self, df: DataFrame) -> DataFrame:
        return df.withColumn(REVISION, F.lit(self.stored.version + 1))


class DeduplicatedLog(_RevisionedTable):
    """An append-only log that stores each row of a feed exactly once, even if it is redelivered.

    Rows with the same ID are exact duplicates and so share a partition, which means only the partitions
    in a batch need to be scanned. IDs never expire, and no executor has to hold all of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        id_column: str,
        layout: PartitionLayout,
    ) -> None:
        super().__init__(spark, location, schema, layout)
        self._id = id_column

    @property
    def position(self) -> int:
        """The log's end offset. A consumer commits it with its own write and resumes from there."""
        return self.stored.version

    def admit(self, batch_df: DataFrame) -> None:
        """Deduplicate the batch and append the rows whose ID is not already in the log."""
        new_df = batch_df.select(*self.columns).distinct()
        if self.position:
            existing_df = self.stored.read(self.stored.partitions_of(batch_df))
            new_df = new_df.join(existing_df, self._id, "left_anti")
        self.stored.append(self._revised(new_df))
        self.stored.compact()

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        return self.stored.read(partitions).drop(REVISION)

    def since(self, position: int) -> DataFrame:
        """Return the rows appended after `position`."""
        return (
            self.stored.read(written_after=position)
            .filter(F.col(REVISION) > position)
            .drop(REVISION)
        )


class UpsertTable(_RevisionedTable):
    """A keyed merge-on-read table where the cost of an upsert is proportional to its batch size.

    Upserts are appended, and `combine` merges the rows for each key on read or during partition
    compaction. Each key must map to exactly one partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        combine: CombineFn,
        layout: PartitionLayout | None = None,
    ) -> None:
        super().__init__(spark, location, schema, layout)
        self._combine = combine

    def upsert(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Upsert `df`, which must have one row per key."""
        self.stored.append(self._revised(df), progress)
        if self.stored.compact(
            lambda unmerged_df: self._revised(self._combine(unmerged_df))
        ):
            self.stored.expire(READABLE_VERSIONS)

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        df = self.stored.read(partitions)
        if any(
            write_count > 1
            for write_count in self.stored.writes_per_partition(partitions).values()
        ):
            df = self._combine(df)
        return df.select(*self.columns)


def combine_by_aggregate(
    key: Sequence[str], agg_template: str, **overrides: str
) -> CombineFn:
    """Return a combiner that aggregates each column by key using a SQL template, where {} is the column name."""

    def combine(df: DataFrame) -> DataFrame:
        value_columns = [
            column for column in df.columns if column not in (*key, REVISION)
        ]
        agg_exprs = [
            f"{overrides.get(column, agg_template).format(column)} AS {column}"
            for column in value_columns
        ]
        return df.groupBy(*key).agg(*map(F.expr, agg_exprs))

    return combine


def combine_by_latest(key: Sequence[str]) -> CombineFn:
    """Return a combiner that keeps the most recently upserted row for each key.

    Each write has one row per key, so map-side aggregation would only waste memory in the scan tasks.
    """
    combine = combine_by_aggregate(key, f"max_by({{}}, {REVISION})")
    return lambda df: combine(df.repartition(estimate_partition_count(df), *key))
