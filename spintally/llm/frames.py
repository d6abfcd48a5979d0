"""DataFrame utilities for helper columns, lookup joins and temporary tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.operators.joins import broadcast_join_if_small, join_sieved
from spintally.sources.folders import Folder
from spintally.sources.scratch import create_scratch_folder, write_and_read


def wrap_row(df: DataFrame, *helper_cols: Column | str) -> DataFrame:
    """Nest all columns in a `row` struct and add helper columns without name collisions. Unpack with `row.*`."""
    return df.select(F.struct("*").alias("row"), *helper_cols)


def null_safe_id() -> Column:
    """Wrap doc_id in a struct to form a null-safe join key named `id`.

    Spark infers no null filter for this key, so matched and unmatched rows can reuse the same shuffle.
    """
    return F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("id")


def join_texts(
    texts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    entries: Column | None = None,
) -> DataFrame:
    """Join texts to a materialized lookup table. If it is too large to broadcast, shuffle only possible matches."""
    return broadcast_join_if_small(
        texts, lookup, join_keys, how, entries, otherwise=join_sieved
    )


@contextmanager
def temporary_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to shared scratch storage and reads it back. Clean up on exit."""
    folder = Folder(spark, create_scratch_folder(spark, label))
    dir_name = folder.reserve("tables")
    table_ids = count()
    try:
        yield lambda df: write_and_read(
            df, folder.path(f"{dir_name}/{next(table_ids)}")
        )
    finally:
        folder.discard(dir_name)
