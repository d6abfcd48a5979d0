"""Helpers for running vectorized code over small chunks of text on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spintally.llm.arrays import chunk_by_weight
from spintally.operators.tasks import Columns, map_batches, ship_package

# Intermediate arrays are many times larger than the input text; at this chunk size they still fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 64


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to small Arrow batches of a DataFrame with a `text` column."""
    return map_batches(
        df, lambda batches: map(func, chunk_text_batches(batches)), schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that returns a struct for each text."""
    ship_package(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(func(texts[chunk]), arrow_schema)
            for chunk in _chunk_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return F.arrow_udf(apply_in_chunks, return_type)


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller chunks by text size. Individual texts are never split."""
    return (batch[chunk] for batch in batches for chunk in _chunk_slices(batch["text"]))


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return chunk_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        _CHUNK_BYTES,
    )
