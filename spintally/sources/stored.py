"""Versioned Parquet tables that support reads concurrent with writes.

Spark's overwrite mode deletes the old files first: a failure loses data, readers see an incomplete table, and a
query cannot overwrite its own input. Here every write goes to a new folder, and a single journal record then commits
the list of folders that make up the table. Superseded folders are retained for active readers until they expire.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spintally.model import COUNTS
from spintally.sources.folders import Folder, Journal
from spintally.sources.schemas import empty_dataframe

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partitions made up of more writes than this are eligible for compaction.
MAX_WRITES_PER_PARTITION = 16

# Spark splits scans by file and byte size. Repetitive rows compress to almost nothing, so cap the rows per file.
ROWS_PER_FILE = 5_000_000

# Number of shards in a hash layout. Existing tables depend on this value.
KEY_SHARDS = 16

Partitions = Collection[str | date]

# The offset a write has reached in each source, e.g. {"stream": 17} for a stream's 17th micro-batch.
Progress = Mapping[str, int]


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme: one folder per value of an existing or derived column.

    Partition values are listed in the journal, so cardinality must be low: dates, or a fixed set of labels. Disable
    `rebalanced` when an upstream shuffle already distributes rows evenly and writes rarely span many partitions.
    """

    column: str
    derive: Callable[[], Column] | None = None
    rebalanced: bool = True

    def value(self) -> Column:
        return self.derive() if self.derive else F.col(self.column)


BY_STARTDATE = PartitionLayout("startdate")


def hash_layout(key: Sequence[str], *prefix_columns: str) -> PartitionLayout:
    """Partition by `prefix_columns` and a hash of `key`, so that a small set of keys touches few partitions."""
    return PartitionLayout(
        "shard",
        lambda: F.concat_ws(
            "_", *prefix_columns, F.pmod(F.xxhash64(*key), F.lit(KEY_SHARDS))
        ),
    )


class StoredTable:
    """A Parquet table with atomic commits.

    An instance sees a snapshot of the table as of when it was opened, plus its own commits. If another
    writer has committed since then, its next commit raises `ConcurrentWriteError`. A write whose
    `progress` has already been recorded is treated as a replay and skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        layout: PartitionLayout | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema.toNullable()
        self.layout = layout
        self._folder = Folder(spark, location)
        self._journal = Journal(spark, self._folder.path("_journal"))

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> StoredTable | None:
        """Open the table at `location` for reading, or return None if there is no stored table there."""
        schema_ddl = Journal(spark, f"{location}/_journal").current.get("columns")
        return (
            cls(spark, location, StructType.fromDDL(schema_ddl)) if schema_ddl else None
        )

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table has never been written."""
        return self._journal.length

    @property
    def origin(self) -> str:
        return f"{self._folder.location} at version {self.version}"

    @property
    def locations(self) -> list[str]:
        """The paths of the Parquet folders in the current version."""
        return [self._folder.path(name) for name in self._folders]

    def progress(self, source: str) -> int:
        """Return the committed offset for `source`, or 0 if there is none."""
        return self._journal.current.get("progress", {}).get(source, 0)

    def read(
        self,
        partitions: Partitions | None = None,
        *,
        version: int | None = None,
        written_after: int = 0,
    ) -> DataFrame:
        """Read the current or given version, optionally limited to `partitions` or to writes after `written_after`."""
        folders = (
            self._folders
            if version is None
            else self._journal.record(version).get("folders", {})
        )
        return self._scan(
            [
                name
                for name in _filter_by_partitions(folders, partitions)
                if folders[name] > written_after
            ]
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of `df` under this table's layout."""
        values_df = df.select(
            F.coalesce(self.layout.value().cast("string"), F.lit(NULL_PARTITION))
        )
        return {value for (value,) in values_df.distinct().collect()}

    def partitions_written_after(self, version: int) -> set[str]:
        return {
            _partition_value(name)
            for name, write_version in self._folders.items()
            if write_version > version
        }

    def writes_per_partition(
        self, partitions: Partitions | None = None
    ) -> Counter[str]:
        return Counter(
            _partition_value(name)
            for name in _filter_by_partitions(self._folders, partitions)
        )

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        self._change(df, progress, lambda written_partitions: ())

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the whole table. `df` may be derived from the table itself."""
        self._change(df, progress, lambda written_partitions: None)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._change(df, None, lambda written_partitions: written_partitions)

    def replace(
        self, partitions: Partitions, df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Drop the given partitions and append `df` in a single commit."""
        self._change(df, progress, lambda written_partitions: partitions)

    def compact(
        self, combine: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> bool:
        """Rewrite partitions fragmented by frequent appends as a single write. Return True if there were any."""
        fragmented = [
            name
            for name, n in self.writes_per_partition().items()
            if n > MAX_WRITES_PER_PARTITION
        ]
        if fragmented:
            self.replace(fragmented, combine(self.read(fragmented)))
        return bool(fragmented)

    def expire(self, keep_versions: int = 1) -> list[str]:
        """Expire folders that are not referenced by the latest `keep_versions` versions.

        Folders written by this process are deleted. The rest are returned for their owner to delete.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        retained_versions = range(self.version, 0, -1)[:keep_versions]
        referenced = {
            name
            for version in retained_versions
            for name in self._journal.record(version)["folders"]
        }
        active_dirs = {name.partition("/")[0] for name in referenced}
        expired = []
        for write_dir, prefix in self._folder.reserved_children().items():
            label, _, version = prefix.partition("=")
            if (
                label != "write"
                or not version.isdecimal()
                or int(version) > self.version
                or write_dir in referenced
            ):
                continue
            subdirs = [
                f"{write_dir}/{child}"
                for child in self._folder.children(write_dir)
                if "=" in child
            ]
            expired += (
                [path for path in subdirs if path not in referenced]
                if write_dir in active_dirs
                else [write_dir]
            )
        return self._folder.discard_all(expired)

    @property
    def _folders(self) -> dict[str, int]:
        """A mapping from each current folder to the version that wrote it."""
        return self._journal.current.get("folders", {})

    def _change(
        self,
        df: DataFrame,
        progress: Progress | None,
        get_partitions_to_drop: Callable[[set[str]], Partitions | None],
    ) -> None:
        if progress and all(
            offset <= self.progress(source) for source, offset in progress.items()
        ):
            return
        added = self._write(df)
        removed = set(
            _filter_by_partitions(
                self._folders,
                get_partitions_to_drop({_partition_value(name) for name in added}),
            )
        )
        if added or removed or progress:
            retained = {
                name: version
                for name, version in self._folders.items()
                if name not in removed
            }
            self._journal.add(
                columns=self.schema.toDDL(),
                folders=retained | dict.fromkeys(added, self.version + 1),
                progress={
                    **self._journal.current.get("progress", {}),
                    **(progress or {}),
                },
            )

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = self._folder.reserve(f"write={self.version + 1}")
        df = df.select(*self.schema.names).to(self.schema)
        if self.layout is None:
            df.write.parquet(self._folder.path(write_dir))
            return [write_dir]
        # Rebalancing writes a small partition as one file and splits a large one across as many tasks as it needs.
        column = self.layout.column
        df = df.withColumn(column, self.layout.value())
        output_df = df.hint("rebalance", column) if self.layout.rebalanced else df
        output_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
            column
        ).parquet(self._folder.path(write_dir))
        subdirs = [
            f"{write_dir}/{child}"
            for child in self._folder.children(write_dir)
            if child.startswith(column)
        ]
        if not subdirs:
            self._folder.discard(write_dir)
        return subdirs

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._folder.location
        )
        return reader.parquet(*map(self._folder.path, folders)).select(
            *self.schema.names
        )


def open_counts_table(spark: SparkSession, location: str) -> StoredTable:
    """Open the counts history, partitioned by day so that jobs read and rewrite only the days they need."""
    return StoredTable(spark, location, COUNTS.schema, BY_STARTDATE)


def _partition_value(folder: str) -> str:
    """Extract the partition value from 'write=.../column=value', or return '' for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


def _filter_by_partitions(
    folders: Iterable[str], partitions: Partitions | None
) -> list[str]:
    if partitions is None:
        return list(folders)
    partition_values = {str(value) for value in partitions}
    return [name for name in folders if _partition_value(name) in partition_values]
