"""Bucketed Parquet folders, which Spark can join and aggregate without a shuffle.

Spark supports bucketing only through its catalog, so a folder is temporarily registered as an
external table while it is written or opened. Dropping that table does not delete the files.
Other readers see a bucketed folder as plain Parquet.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from io import BytesIO
from urllib.parse import unquote
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spintally.functions.columns import quoted
from spintally.session import with_conf
from spintally.sources.folders import Folder
from spintally.sources.scratch import create_scratch_folder

# Stores a folder's bucket spec. Spark ignores files whose names start with an underscore.
_MARKER = "_buckets.json"
# Spark writes no file for an empty bucket, and schema inference needs a file. The suffix denotes bucket 0.
_EMPTY_BUCKET = "part-empty_00000.parquet"


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hash-partitions rows by `columns` into `count` bucket files."""

    count: int
    columns: tuple[str, ...]

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> BucketSpec | None:
        """Return a folder's bucket spec, or None if it is not bucketed."""
        folder = Folder(spark, location)
        if not folder.exists(_MARKER):
            return None
        metadata = json.loads(folder.read_text(_MARKER))
        return cls(metadata["count"], tuple(metadata["columns"]))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, *self.columns)

    def kept_in_joins(self, df: DataFrame) -> DataFrame:
        """Configure `df` so that a join on a superset of the bucket columns shuffles only the other side."""
        return with_conf(
            df,
            {
                "spark.sql.requireAllClusterKeysForCoPartition": "false",
                "spark.sql.shuffle.partitions": str(self.count),
            },
        )

    def write(self, df: DataFrame, location: str) -> DataFrame:
        """Write `df` to a new bucketed folder and read it back."""
        spark = df.sparkSession
        folder = Folder(spark, location)
        with _temp_table_name(spark) as table_name:
            writer = self.kept_in_joins(self.arrange(df)).write.bucketBy(
                self.count, *self.columns
            )
            writer.saveAsTable(
                table_name, format="parquet", path=folder.absolute_location
            )
            if not any(child.endswith(".parquet") for child in folder.children(".")):
                folder.create_file(_EMPTY_BUCKET, _empty_parquet(df.schema))
            folder.create_file(_MARKER, json.dumps(asdict(self)).encode())
            return spark.table(table_name)

    def hold(self, df: DataFrame) -> bool:
        """Return whether `df` reads from a single folder written with this bucket spec."""
        folders = {unquote(file).rpartition("/")[0] for file in df.inputFiles()}
        return (
            len(folders) == 1 and BucketSpec.of(df.sparkSession, folders.pop()) == self
        )

    def stored(self, df: DataFrame) -> DataFrame:
        """Return `df` bucketed for reuse across joins, writing it to scratch unless it already matches this spec."""
        return (
            df
            if self.hold(df)
            else self.write(
                df, f"{create_scratch_folder(df.sparkSession, 'buckets')}/rows"
            )
        )

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read a folder written with this bucket spec."""
        column_defs = [
            f"{quoted(name)} {dtype}"
            for name, dtype in spark.read.parquet(location).dtypes
        ]
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({', '.join(column_defs)}) USING parquet"
                f" CLUSTERED BY ({', '.join(map(quoted, self.columns))}) INTO {self.count} BUCKETS LOCATION :place",
                {"place": Folder(spark, location).absolute_location},
            )
            return spark.table(table_name)


def open_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet file or folder, using its bucket spec if it has one."""
    buckets = BucketSpec.of(spark, location)
    return buckets.read(spark, location) if buckets else spark.read.parquet(location)


def _empty_parquet(schema: StructType) -> bytes:
    buffer = BytesIO()
    pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
    return buffer.getvalue()


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spintally_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
