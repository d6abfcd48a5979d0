"""Shared query helpers for loading source tables and managing output locations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spintally.model import ALL_TABLES, COUNTS, JOB_TABLES, USER_STATE, Table
from spintally.session import rebind_to_session, shuffle_partitions
from spintally.settings import RunSettings
from spintally.sources.scratch import create_scratch_folder
from spintally.sources.sizing import bounded_scan_session, estimate_partition_count
from spintally.sources.snapshots import SnapshotStore
from spintally.sources.stored import StoredTable, open_counts_table
from spintally.sources.tables import Tables, folder_tables, parquet_tables

# A folder containing each table as `<name>.parquet`, or a `Tables` instance for any other storage.
Source = str | Tables

# Queries default to a fixed run date so that results are reproducible.
SETTINGS = RunSettings(date(2024, 3, 5))


def load_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a source to its `Tables`."""
    return source if isinstance(source, Tables) else folder_tables(spark, source)


def load_tables_with_bounded_splits(spark: SparkSession, source: Source) -> Tables:
    """Like `load_tables`, but cap the split size of a folder's files, for jobs that hold their input in memory."""
    if isinstance(source, Tables):
        return source
    tables = folder_tables(bounded_scan_session(spark), source)
    for table in ALL_TABLES:
        tables = tables.rearranged(table, lambda df: rebind_to_session(df, spark))
    return tables


def read(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read one source table, validated against its declared schema."""
    return load_tables(spark, source).read(table)


class Workspace:
    """A copy-on-write layer over a read-only source. Writes go to `home`, by default a new scratch folder.

    A table is copied to `<home>/<table name>` on its first update. Later reads and writes use that copy,
    so jobs that share a `home` see each other's changes.
    """

    def __init__(
        self, spark: SparkSession, source: Source, home: str | None = None
    ) -> None:
        self._spark = spark
        self._originals = load_tables(spark, source)
        self._home = str(home or create_scratch_folder(spark, "home")).rstrip("/")

    def folder(self, name: str) -> str:
        return f"{self._home}/{name}"

    def tables(self) -> Tables:
        """Return all tables, preferring workspace copies over the source."""
        paths = {table.name: self.folder(table.name) for table in JOB_TABLES}
        copies = {
            name: path
            for name, path in paths.items()
            if StoredTable.at(self._spark, path)
        }
        return self._originals | parquet_tables(self._spark, copies)

    def read(self, table: Table) -> DataFrame:
        """Read the workspace copy of a table, falling back to the source."""
        copy = StoredTable.at(self._spark, self.folder(table.name))
        return copy.read() if copy else self._originals.read(table)

    def updatable(self, table: Table) -> StoredTable:
        """Return the writable workspace copy of a table, creating it if needed."""
        df = self.read(table)
        copy = self._copy(table, df)
        if not copy.version:
            copy.append(df)
        return copy

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the workspace copy of a table with `df`, and return the written rows."""
        copy = self._copy(table, df)
        copy.overwrite(df)
        return copy.read()

    def _copy(self, table: Table, df: DataFrame) -> StoredTable:
        if table is COUNTS:
            return open_counts_table(self._spark, self.folder(table.name))
        return StoredTable(self._spark, self.folder(table.name), df.schema)


def create_snapshot_store(
    spark: SparkSession, tables: Tables | None = None
) -> SnapshotStore:
    """Create an empty scratch store with one user bucket per shuffle partition, or more if `tables` needs them."""
    num_buckets = (
        estimate_partition_count(tables.read(USER_STATE))
        if tables
        else shuffle_partitions(spark)
    )
    return SnapshotStore(spark, create_scratch_folder(spark, "snapshots"), num_buckets)
