"""Base classes for streaming jobs that read a feed and apply each micro-batch to stored tables exactly once.

No job uses a watermark, because offline listening data arrives days late and must still be counted. Long-lived
state is stored in date-partitioned Parquet, and a micro-batch reads only the partitions it affects. Spark's state
store is used when the state is bounded by one run date; a micro-batch's cost then depends only on its own keys.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spintally.model import Table
from spintally.session import configured, rebind_to_session
from spintally.sources.folders import Folder
from spintally.sources.sizing import bounded_scan_session, estimate_partition_count
from spintally.sources.stored import Progress, StoredTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed(
    spark: SparkSession, location: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream with the table's declared schema."""
    if Folder(spark, location).is_file():
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        parent, _, file_name = str(location).rpartition("/")
        location = f"{parent or '.'}/{{{file_name}}}"
    reader = bounded_scan_session(spark).readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return rebind_to_session(reader.parquet(str(location)), spark)


class StreamJob(ABC):
    """A streaming job that keeps stored tables up to date. Its tables and checkpoint are stored under `home`.

    Spark replays the last micro-batch on restart, so every write in `apply` must either be
    idempotent or pass `progress` so that the table can detect the replay. To resume, create
    a new job with the same `home`.
    """

    feed: ClassVar[Table]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, home: str) -> None:
        self.spark, self.home = spark, str(home)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, progress: Progress) -> None:
        """Write one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last micro-batch seen by this instance."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query over `feed` rows with a trigger interval such as '5 minutes', or `availableNow` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    batch_df, {"stream": batch_id + 1}
                )
            )
            .option("checkpointLocation", f"{self.home}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, location: str, files_per_batch: int | None = None) -> None:
        """Process all feed files that have arrived since the last run, then stop."""
        self.start(
            read_feed(self.spark, location, self.feed, files_per_batch)
        ).awaitTermination()


class KeyedStateJob(StreamJob):
    """A job that seeds Spark's state store from a table once, then aggregates its feed into that state."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, home: str, initial: DataFrame) -> None:
        """Snapshot `initial` on the first run. Later runs reuse that snapshot."""
        super().__init__(spark, home)
        self._initial = StoredTable(spark, f"{home}/initial", initial.schema)
        self._initial.append(initial, {"initial": 1})
        self._state_partitions = estimate_partition_count(initial)

    def with_initial(self, stream_df: DataFrame) -> DataFrame:
        """Union the initial rows into the stream's first micro-batch. Columns missing on either side are null."""
        initial = (
            bounded_scan_session(self.spark)
            .readStream.schema(self._initial.schema)
            .parquet(*self._initial.locations)
        )
        return stream_df.unionByName(initial, allowMissingColumns=True)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with RocksDB state (on disk and off-heap), unless the session sets its own state store.

        The state partition count is sized from the initial rows. Spark fixes that count on the first run.
        """
        spark = stream_df.sparkSession
        shuffle_conf = {"spark.sql.shuffle.partitions": str(self._state_partitions)}
        with configured(
            spark, {_STATE_STORE: spark.conf.get(_STATE_STORE, _ROCKSDB)} | shuffle_conf
        ):
            return super().start(stream_df, every)
