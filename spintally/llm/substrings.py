"""Substring deduplication: remove passages that appear in an earlier document, using level-wise doubling.

A 50-word window can only be a duplicate if all of its sub-windows are. Each level checks one sub-window
length (13, 26, 50) and passes only positions with a match to the next level, until no candidates remain.

To reduce shuffle size, each level represents a full window by its *anchor* (minimizer): the sub-window with the
smallest hash. Identical windows have identical anchors, so there are no false negatives. Adjacent windows usually
share an anchor, so each such *run* is shuffled as a single row. A run that matches the run in its anchor's
earliest document is resolved immediately. Windows are compared using two independent 64-bit hashes.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.llm.arrays import is_run_start, expand_ranges
from spintally.llm.batches import map_texts
from spintally.llm.frames import join_texts, temporary_tables
from spintally.llm.words import Words, hash_windows
from spintally.operators.joins import join_lookup, union_all
from spintally.operators.tasks import Columns
from spintally.sources.scratch import materialize

# `version` is a hash of the text that distinguishes different texts with the same doc_id.
_TEXT_KEY = ["doc_id", "version"]
_RUNS_SCHEMA = "anchor long, content long, doc_id long, version int, start int, end int"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, doublings: int = 2
) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller doc_id.

    Returns doc_id, the remaining text, n_words (before removal), n_removed and the 0-based `removed` word
    ranges for each row. Whitespace in the remaining text is preserved. Windows are matched against the
    original input, starting with an anchor length of ceil(window / 2 ** doublings).

    Null text is treated as empty. Duplicates within a document, or between rows with the same doc_id, are
    kept. Rows with a null doc_id have no ordering, so they are excluded from matching and left intact.
    """
    if window < 1 or doublings < 0:
        raise ValueError("window must be positive, and doublings not negative")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    )
    repeated_ranges = _find_repeated_windows(
        texts.filter("doc_id IS NOT NULL"), window, math.ceil(window / 2**doublings)
    )
    texts_with_ranges = join_texts(
        texts, repeated_ranges, _TEXT_KEY, "left", entries=F.size("starts")
    )
    return map_texts(
        texts_with_ranges,
        partial(_remove_repeated_words, window=window),
        _RESULT_SCHEMA,
    )


def _find_repeated_windows(
    candidates: DataFrame, window: int, length: int
) -> DataFrame:
    """Return the ranges of start positions of repeated windows, for each text that has any."""
    repeats_by_level = []
    with temporary_tables(candidates.sparkSession, "candidates") as write_temp_table:
        for level in count(1):
            classified = _classify_runs(
                map_texts(
                    candidates,
                    partial(
                        _find_anchor_runs, window=window, length=length, seed=level
                    ),
                    _RUNS_SCHEMA,
                )
            )
            repeats_by_level.append(classified.filter("repeated"))
            unresolved = classified.filter("NOT repeated").drop("repeated")
            if unresolved.isEmpty():
                break
            texts = candidates.drop("starts", "ends")
            candidates = join_texts(
                texts, unresolved, _TEXT_KEY, entries=F.size("starts")
            )
            if level == 1:
                # Materialize the candidates so later levels don't rescan the full corpus.
                candidates = write_temp_table(candidates)
            # At full length only anchor hash collisions remain unresolved, and the next level's seed separates them.
            length = min(2 * length, window)
    range_aggs = [
        F.flatten(F.collect_list(col_name)).alias(col_name)
        for col_name in ("starts", "ends")
    ]
    return materialize(
        union_all(repeats_by_level).groupBy(*_TEXT_KEY).agg(*range_aggs), "repeats"
    )


def _find_anchor_runs(
    batch: pa.RecordBatch, window: int, length: int, seed: int
) -> Columns:
    """Find runs of candidate windows sharing a `length`-word anchor. Without `starts`, all windows are candidates."""
    words = Words.of(batch["text"])
    if "starts" in batch.schema.names:
        starts, ends = (
            batch[col_name].flatten().to_numpy() for col_name in ("starts", "ends")
        )
        range_indices, positions = expand_ranges(starts, ends - starts)
        rows = pc.list_parent_indices(batch["starts"]).to_numpy()[range_indices]
    else:
        rows, positions = expand_ranges(0, np.maximum(words.counts - window + 1, 0))
    window_starts = words.bounds[rows] + positions
    anchors = _sliding_minimum(
        hash_windows(words.hashes, length, seed), window - length + 1
    )[window_starts]
    content_hashes = hash_windows(words.hashes, window)[window_starts]
    is_new_run = is_run_start(anchors, rows, positions - np.arange(len(positions)))
    run_starts = np.flatnonzero(is_new_run)
    # Count consecutive identical windows once, so a run of one repeated word hashes the same at any length.
    content_hashes *= is_new_run | is_run_start(content_hashes)
    return {
        "anchor": anchors[run_starts].view(np.int64),
        "content": np.add.reduceat(content_hashes, run_starts).view(np.int64),
        "doc_id": batch["doc_id"].take(rows[run_starts]),
        "version": batch["version"].take(rows[run_starts]),
        "start": positions[run_starts],
        "end": positions[run_starts] + np.diff(run_starts, append=len(positions)),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _classify_runs(runs: DataFrame) -> DataFrame:
    """Classify each text's ranges of window starts as `repeated` or unresolved (to be checked at the next level).

    A run is dropped if no other document shares its anchor, or if it is the earliest and all other runs match it.
    """
    with temporary_tables(runs.sparkSession, "runs") as write_temp_table:
        runs = write_temp_table(runs)
        anchor_stats = runs.groupBy("anchor").agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.min_by("content", "doc_id").alias("first_content"),
            (F.min("content") != F.max("content")).alias("varied"),
        )
        shared_runs = join_lookup(
            runs, anchor_stats.filter("first_id < last_id").drop("last_id"), ["anchor"]
        )
        classified = shared_runs.withColumn(
            "repeated", F.expr("doc_id > first_id AND content = first_content")
        )
        boundaries = (
            classified.filter("repeated OR varied")
            .groupBy(*_TEXT_KEY, "repeated")
            .agg(
                F.collect_set("start").alias("starts"),
                F.collect_set("end").alias("ends"),
            )
        )
        # Runs never overlap, so adjacent runs can be merged by dropping their shared boundaries.
        merged = boundaries.selectExpr(
            *_TEXT_KEY,
            "repeated",
            "sort_array(array_except(starts, ends)) AS starts",
            "sort_array(array_except(ends, starts)) AS ends",
        )
        return materialize(merged, "verdicts")


def _remove_repeated_words(batch: pa.RecordBatch, window: int) -> Columns:
    """Remove the words covered by repeated windows, along with their trailing whitespace."""
    words = Words.of(batch["text"])
    texts = batch["text"].fill_null("").cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(batch), np.int64)
    removed = [[] for _ in texts]
    for row in pc.indices_nonzero(batch["starts"].is_valid()).to_pylist():
        starts, ends = (
            np.sort(batch[col_name][row].values.to_numpy())
            for col_name in ("starts", "ends")
        )
        ends += window - 1
        has_gap = starts[1:] > ends[:-1]
        starts, ends = starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]
        text, word_slice = texts[row], slice(*words.bounds[row : row + 2])
        offsets = np.append(
            words.starts[word_slice] - words.text_offsets[row], len(text)
        )
        texts[row] = b"".join(
            text[start:end]
            for start, end in zip([0, *offsets[ends]], [*offsets[starts], None])
        )
        n_removed[row], removed[row] = (ends - starts).sum(), list(
            zip(starts.tolist(), ends.tolist())
        )
    return dict(
        doc_id=batch["doc_id"],
        text=texts,
        n_words=words.counts,
        n_removed=n_removed,
        removed=removed,
    )
