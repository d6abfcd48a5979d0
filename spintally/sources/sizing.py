"""Partition sizing that keeps task size bounded as tables grow.

A row of small counts takes about 6 bytes in Parquet and over 100 in a hash table or a sort. Spark sizes
tasks by compressed bytes, so by default a single task gets gigabytes of such rows and spills to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spintally.session import (
    rebind_to_session,
    clone_session,
    shuffle_partitions,
    with_conf,
)
from spintally.sources.scratch import materialize

# Config key and default for the maximum Parquet bytes read per task.
TASK_BYTES = "spark.spintally.taskBytes"
_DEFAULT_TASK_BYTES = "8m"

# A post-shuffle task may hold several copies of its rows, for aggregation, sorting and joining.
_PARTITIONS_PER_SPLIT = 4

# Above this, shuffle blocks get so small that spilling is cheaper. A higher session setting still applies.
_MAX_PARTITIONS = 20_000


def bounded_scan_session(spark: SparkSession) -> SparkSession:
    """Return a clone of the session that caps the split size of the files it opens."""
    return clone_session(spark, _byte_limits(spark))


def with_bounded_tasks(df: DataFrame) -> DataFrame:
    """Bind `df` to a cloned session with shuffles and scans of intermediate results sized for its data."""
    shuffle_conf = {"spark.sql.shuffle.partitions": str(estimate_partition_count(df))}
    return with_conf(df, _byte_limits(df.sparkSession) | shuffle_conf)


def materialize_bounded(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` with bounded task sizes and return the result bound to the original session."""
    return rebind_to_session(
        materialize(with_bounded_tasks(df), prefix), df.sparkSession
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the shuffle partition count from input file sizes, with the session's setting as the minimum."""
    spark = df.sparkSession
    estimated_partitions = (
        _source_bytes(df) * _PARTITIONS_PER_SPLIT // _task_bytes(spark)
    )
    return max(shuffle_partitions(spark), min(estimated_partitions, _MAX_PARTITIONS))


def _source_bytes(df: DataFrame) -> int:
    """Return the total input size in bytes. Sources of unknown size, such as databases, count as zero."""
    default_size = _get_conf_bytes(df.sparkSession, "spark.sql.defaultSizeInBytes")
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < default_size // 1024)


def _byte_limits(spark: SparkSession) -> dict[str, str]:
    split_bytes = _task_bytes(spark)
    limits = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes // 8,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": split_bytes,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": split_bytes // 8,
    }
    return {
        key: str(min(limit, _get_conf_bytes(spark, key)))
        for key, limit in limits.items()
    }


def _task_bytes(spark: SparkSession) -> int:
    return _get_conf_bytes(spark, TASK_BYTES, _DEFAULT_TASK_BYTES)


def _get_conf_bytes(spark: SparkSession, key: str, *default: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key, *default)
    )
