"""Fold assignment and sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of doc_id modulo `num_folds` equals `fold`. Rows with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` (doc_id, text, label) rows, one per id, deterministically by a hash of the id.

    `labels` has the columns doc_id and label. Labels other than 0 and 1 are ignored, and 1 takes precedence if
    an id has both. If an id has multiple texts, the lexicographically smallest is used. Null is treated as empty.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("label").cast("int")).alias("label")
    )
    id_hash = F.xxhash64("doc_id")
    # Downsample first to bound the input to the single task that applies the limit.
    downsampled = doc_labels.filter(
        F.pmod(id_hash, F.lit(max(doc_labels.count(), 1))) < 2 * max_examples
    )
    sample = downsampled.orderBy(id_hash, "doc_id").limit(max_examples)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
