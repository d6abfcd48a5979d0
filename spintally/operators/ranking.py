"""Rank rows within groups without sorting an entire group in a single task.

Every `order_by` must end with a column that is unique within the group, so that ranks have no ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spintally.operators.joins import broadcast_join_if_small
from spintally.sources.scratch import materialize

_RANKS_PER_CHUNK = 32


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column], n: int, rank: str
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in the int column `rank`.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each map task emits at
    most `n` rows per group. Falls back to a full ranking when `n` reaches the threshold for that optimization.
    """
    if n >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_rows = with_group_rank(df, group, order_by, rank).filter(F.col(rank) <= n)
        return top_rows.withColumn(rank, F.col(rank).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= n)


def with_group_rank(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column], rank: str
) -> DataFrame:
    """Add each row's 1-based rank within its group as the bigint column `rank`.

    Rows are range-partitioned in sort order, so a large group spans many partitions. A rank is the row
    number within the partition plus the group's row count in preceding partitions. The partitioned data
    is materialized because range boundaries are sampled and both terms must use the same boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*group, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "ranking",
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one offset per partition.
    offsets = (
        partitioned.groupBy(*group, "_slice")
        .agg(F.count("*").alias("_rows"))
        .select(
            *group, "_slice", F.sum("_rows").over(preceding_window).alias("_earlier")
        )
        .filter("_earlier > 0")
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*group, "_slice").orderBy(*order_by)
    )
    return partitioned.join(F.broadcast(offsets), [*group, "_slice"], "left").select(
        *df.columns, (F.coalesce("_earlier", F.lit(0)) + local_rank).alias(rank)
    )


def leading_rows(
    askers: DataFrame,
    ranking: DataFrame,
    group: Sequence[str],
    depth: str,
    rank: str,
    skipped: int = 0,
) -> DataFrame:
    """Join each row of `askers` to ranks `skipped` + 1 through `depth` of its group's materialized ranking.

    Rows are looked up by rank, so the cost is the sum of the depths rather than a per-group cross join. Ranks
    are joined in chunks and only exploded to one row per input row and rank after the join.
    """
    chunk_template = f"({{}} - {skipped + 1}) DIV {_RANKS_PER_CHUNK}"
    payload = F.struct(*[column for column in ranking.columns if column not in group])
    chunks = (
        ranking.filter(F.col(rank) > skipped)
        .groupBy(*group, F.expr(chunk_template.format(rank)).alias("_run"))
        .agg(F.collect_list(payload).alias("_places"))
    )
    chunk_ids = F.expr(f"explode(sequence(0L, {chunk_template.format(depth)}))")
    chunk_requests = askers.filter(F.col(depth) > skipped).withColumn("_run", chunk_ids)
    joined = broadcast_join_if_small(
        chunk_requests, chunks, [*group, "_run"], entries=F.size("_places")
    )
    return (
        joined.select("*", F.inline("_places"))
        .filter(F.col(rank) <= F.col(depth))
        .drop("_run", "_places", depth)
    )
