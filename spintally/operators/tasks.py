"""Run vectorized code on the executors, for the few steps that Spark's built-in operators cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from io import BytesIO
from pathlib import Path
from threading import Lock
from typing import Any
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spintally.sources.folders import Folder
from spintally.sources.scratch import create_scratch_folder

# Maps column names to arrays or lists of equal length.
Columns = Mapping[str, Any]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_package_lock = Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow record batches and return a DataFrame with the given schema."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(map_partition, schema)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was imported from an archive, which they already have."""
    package_dir = Path(__file__).resolve().parents[1]
    with _package_lock:
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = BytesIO()
        archive_name = f"{package_dir.name}-tasks.zip"
        with ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, create_scratch_folder(spark, "code"))
        folder.create_file(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.absolute_location}/{archive_name}")
        _contexts_with_package.add(spark.sparkContext)
