"""Benchmark decontamination using a size-partitioned MinHash containment search.

A benchmark item is *contained* in a document if the document has at least a given fraction of the item's
distinct word shingles. Jaccard similarity cannot detect this, since a short item is a tiny part of a long
document.

Items are partitioned by size, in powers of two. Each partition indexes its items' bottom-k MinHash sketches,
with k greater than the number of missing shingles allowed for its largest item. A document's sketch for a
partition includes all its hashes up to the partition's maximum hash, so it grows with document length. A
contained item therefore always shares a known minimum number of sketch values with the document, so there
are no false negatives. Candidates are then verified against the actual words.

Words are lowercased runs of letters and digits. An item with fewer words than a shingle must appear in
full. Items and documents that are null or have no words never match.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.llm.arrays import HashIndex, distinct
from spintally.llm.batches import map_texts
from spintally.llm.frames import wrap_row, join_texts
from spintally.llm.words import Words, is_alphanumeric, hash_windows
from spintally.operators.joins import broadcast_join_if_small, union_all
from spintally.operators.tasks import Columns
from spintally.sources.scratch import materialize

_LEAKS_SCHEMA = (
    "document struct<doc_id: long, version: long>, item_id long, containment double"
)

# Minimum sketch overlap between a document and an item, so that one common phrase does not produce a candidate.
_SPARE_VALUES = 3


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index_bytes: int = 1 << 24,
) -> DataFrame:
    """Return a (document, item_id, containment) row for each item (item_id, text) that a document contains.

    `document` holds the doc_id and a hash of the text, so rows with null or duplicate ids are each
    evaluated on their own text. Duplicate documents and items produce one row. Each broadcast index covers
    about `index_bytes` of item text; a larger benchmark takes one pass over the documents per index.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    items = (
        items.select(F.col("item_id").cast("long"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_passes = math.ceil(total_bytes / index_bytes)
    texts = docs.select(_document_key(), "text")
    leak_dfs = []
    for pass_idx in range(num_passes):
        item_shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_idx
        ).toArrow()
        leak_dfs.append(
            _search_index(
                texts, _ItemIndex(item_shard, shingle_words, Fraction(str(threshold)))
            )
        )
    return (
        union_all(leak_dfs)
        .groupBy("document", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def build_contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's doc_id, contaminated flag, number of contained items (n_items) and maximum containment."""
    summary = leaks.groupBy("document").agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return broadcast_join_if_small(
        docs.select(_document_key()),
        materialize(summary, "leaks"),
        ["document"],
        "left",
    ).selectExpr(
        "document.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(containment, 0) AS containment",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns."""
    contaminated = materialize(leaks.select("document").distinct(), "contaminated")
    return join_texts(
        wrap_row(docs, _document_key()), contaminated, ["document"], "left_anti"
    ).select("row.*")


def _document_key() -> Column:
    return F.expr(
        "struct(CAST(doc_id AS long) AS doc_id, xxhash64(text) AS version)"
    ).alias("document")


def _search_index(texts: DataFrame, index: _ItemIndex) -> DataFrame:
    index_bc = texts.sparkSession.sparkContext.broadcast(index)
    leaks = materialize(
        map_texts(texts, lambda batch: index_bc.value.leaks(batch), _LEAKS_SCHEMA),
        "leaks",
    )
    index_bc.destroy()
    return leaks


def _tokenize_normalized(texts: pa.Array) -> Words:
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return Words.of(pc.utf8_lower(cleaned_texts), is_alphanumeric)


def _build_shingle_set(
    words: Words, text_idx: int, width: int
) -> set[tuple[bytes, ...]]:
    tokens = words.spelled(slice(*words.bounds[text_idx : text_idx + 2]))
    return set(zip(*(tokens[offset:] for offset in range(width))))


class _SketchPartition:
    """A MinHash sketch index for similarly sized items, built from their indices and sorted shingle hashes."""

    def __init__(
        self,
        item_indices: Sequence[int],
        shingle_sets: Sequence[np.ndarray],
        threshold: Fraction,
    ) -> None:
        max_missing = np.array(
            [
                len(hashes) - math.ceil(threshold * len(hashes))
                for hashes in shingle_sets
            ]
        )
        sketch_size = max_missing.max() + _SPARE_VALUES
        sketches = [hashes[:sketch_size] for hashes in shingle_sets]
        lengths = np.array([len(sketch) for sketch in sketches])
        values = np.concatenate(sketches)
        self._numbers = np.array(item_indices)
        self._needed = lengths - max_missing
        self._ceiling = values.max()
        self._members_by_value = HashIndex(
            values, np.repeat(np.arange(len(shingle_sets)), lengths)
        )

    def candidates(self, rows: np.ndarray, hashes: np.ndarray) -> list[tuple[int, int]]:
        """Return (row, item index) pairs with enough sketch overlap, given the row and hash of each shingle."""
        sketch_indices = np.flatnonzero(hashes <= self._ceiling)
        positions, members = self._members_by_value.find(hashes[sketch_indices])
        pairs, overlaps = np.unique(
            rows[sketch_indices[positions]] * len(self._numbers) + members,
            return_counts=True,
        )
        rows, members = np.divmod(pairs, len(self._numbers))
        is_candidate = overlaps >= self._needed[members]
        return list(
            zip(
                rows[is_candidate].tolist(),
                self._numbers[members[is_candidate]].tolist(),
            )
        )


class _ItemIndex:
    """An index over one shard of benchmark items, partitioned by shingle width and shingle count."""

    def __init__(
        self, items: pa.Table, shingle_words: int, threshold: Fraction
    ) -> None:
        self._ids = items["item_id"].to_pylist()
        self._threshold = threshold
        self._words = words = _tokenize_normalized(items["text"].combine_chunks())
        size_buckets = defaultdict(dict)
        for item_idx in np.flatnonzero(words.counts).tolist():
            width = min(shingle_words, int(words.counts[item_idx]))
            hashes = distinct(
                hash_windows(
                    words.hashes[slice(*words.bounds[item_idx : item_idx + 2])], width
                )
            )
            size_buckets[width, len(hashes).bit_length()][item_idx] = hashes
        self._partitions = defaultdict(list)
        for (width, _), sets_by_item in size_buckets.items():
            self._partitions[width].append(
                _SketchPartition(
                    list(sets_by_item), list(sets_by_item.values()), threshold
                )
            )

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        words = _tokenize_normalized(batch["text"])
        rows = []
        item_ids = []
        scores = []
        for width, partitions in self._partitions.items():
            shingles = words.shingles(width)
            candidates = sorted(
                pair
                for partition in partitions
                for pair in partition.candidates(*shingles)
            )
            for row, pairs in groupby(candidates, itemgetter(0)):
                doc_shingles = _build_shingle_set(words, row, width)
                for _, item_idx in pairs:
                    item_shingles = _build_shingle_set(self._words, item_idx, width)
                    containment = Fraction(
                        len(item_shingles & doc_shingles), len(item_shingles)
                    )
                    if containment >= self._threshold:
                        rows.append(row)
                        item_ids.append(self._ids[item_idx])
                        scores.append(float(containment))
        return {
            "document": batch["document"].take(np.array(rows, int)),
            "item_id": item_ids,
            "containment": scores,
        }
