"""Text quality classifier: an additive model over character, word, line and repetition features.

Features are language-independent and extracted from the full text on the executors. The model is trained
on a bounded sample, and scoring sums its lookup tables map-side, without a shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.llm.additive import AdditiveModel, BoostingConfig, fit_additive
from spintally.llm.arrays import is_run_start
from spintally.llm.batches import make_text_udf
from spintally.llm.examples import sample_labelled_texts
from spintally.llm.words import Words, is_alphanumeric

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_SENTENCE_ENDS = list(b'.!?"')

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "word_length",
    "short_words",
    "words_starting_in_marks",
    "words_ending_in_marks",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "words_per_line",
    "finished_lines",
    "repeated_lines",
)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train on up to `max_examples` documents labelled 0 or 1 in `labels` (doc_id, label).

    Features are collected to the driver, but the texts are not. With no training examples, every text scores 0.5.
    """
    features_udf = make_text_udf(
        docs.sparkSession,
        measure_texts,
        ", ".join(f"{name} double" for name in FEATURES),
    )
    features = sample_labelled_texts(docs, labels, max_examples).select(
        "doc_id", "label", features_udf("text").alias("measures")
    )
    examples = (
        features.select("doc_id", "label", "measures.*").toArrow().sort_by("doc_id")
    )
    return fit_additive(
        np.column_stack([examples[name] for name in FEATURES]),
        examples["label"].to_numpy(),
        boosting,
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return doc_id and score (the probability of high quality) for each row. Null text is scored as empty."""

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        features = measure_texts(texts)
        return {
            "score": model.probabilities(
                np.column_stack([features[name] for name in FEATURES])
            )
        }

    score_udf = make_text_udf(docs.sparkSession, score_batch, "score double")
    return docs.select("doc_id", score_udf(F.col("text"))["score"].alias("score"))


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Extract the features of each text, keyed by feature name. Ratios with a zero denominator are 0."""
    words = Words.of(texts)
    lines = Words.of(texts, lambda data: (data != ord("\n")) & (data != ord("\r")))
    data = words.data
    word_lengths = words.ends - words.starts
    byte_counts = np.array(
        [
            np.bincount(text[:-1], minlength=256)
            for text in np.split(data, words.text_offsets[1:-1])
        ]
    )
    byte_ratios = _safe_ratio(byte_counts, byte_counts.sum(1, keepdims=True))
    repeated_word_ratio, top_word_ratio = _repetition_ratios(words, 1)
    return {
        name: byte_ratios[:, list(byte_class)].sum(1)
        for name, byte_class in _BYTE_CLASSES.items()
    } | {
        "byte_entropy": -(
            byte_ratios * np.log2(np.where(byte_counts, byte_ratios, 1))
        ).sum(1),
        "words": words.counts.astype(float),
        "word_length": _mean_per_text(words, word_lengths),
        "short_words": _mean_per_text(words, word_lengths <= 3),
        "words_starting_in_marks": _mean_per_text(
            words, ~is_alphanumeric(data[words.starts])
        ),
        "words_ending_in_marks": _mean_per_text(
            words, ~is_alphanumeric(data[words.ends - 1])
        ),
        "repeated_words": repeated_word_ratio,
        "commonest_word": top_word_ratio,
        "repeated_triples": _repetition_ratios(words, 3)[0],
        "words_per_line": _safe_ratio(words.counts, lines.counts),
        "finished_lines": _mean_per_text(
            lines, np.isin(data[lines.ends - 1], _SENTENCE_ENDS)
        ),
        "repeated_lines": _repetition_ratios(lines, 1)[0],
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _mean_per_text(segments: Words, values: np.ndarray) -> np.ndarray:
    return _safe_ratio(segments.totals(values), segments.counts)


def _repetition_ratios(
    segments: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate shingles and the relative frequency of its most common shingle."""
    text_indices, hashes = segments.shingles(shingle_size)
    index_bits = len(segments.counts).bit_length() + 1
    keys = np.sort(
        text_indices << 64 - index_bits
        | (hashes >> np.uint64(index_bits)).view(np.int64)
    )
    run_starts = np.flatnonzero(is_run_start(keys))
    max_counts = np.zeros(len(segments.counts), np.int64)
    n_shingles = np.maximum(segments.counts - shingle_size + 1, 0)
    np.maximum.at(
        max_counts, text_indices[run_starts], np.diff(run_starts, append=len(keys))
    )
    return _safe_ratio(
        n_shingles - np.bincount(text_indices[run_starts], minlength=len(n_shingles)),
        n_shingles,
    ), _safe_ratio(max_counts, n_shingles)
