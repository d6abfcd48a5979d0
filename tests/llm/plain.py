"""Brute-force reference implementations of the operators, and synthetic documents to test them on."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic edge cases: null, blank, non-ASCII and very long texts, and null, duplicate and extreme IDs.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "Ünï ünï 数字 🙂 no\u00a0break \x00 nul"),
    (9007, "x" * 100_000),
    (9008, "again " * 30_000),
    (9009, "again " * 70),
    (9010, "a repeated row " * 40),
    (9010, "a repeated row " * 40),
    (9011, "one id with this text " * 20),
    (9011, "the same id with another text " * 20),
    (9012, "the same id with another text " * 20),
    (None, "a repeated row " * 40),
    (None, "without an id"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, "the  least id"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with the operators' output and internal columns."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    colliding_cols = "row size digest rank length prefix version starts score label lot origin document bundle count".split()
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in (*colliding_cols, "odd.name")]
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def generate_near_duplicates(
    seed: int, num_originals: int = 25, copies: int = 6, vocabulary: int = 300
) -> list[Document]:
    """Generate clusters of near-duplicate documents with a few edits per copy. Many share one long passage."""
    rng = random.Random(seed)

    def random_words(count: int) -> list[str]:
        return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]

    passage, texts = random_words(70), []
    for _ in range(num_originals):
        cluster = [
            random_words(rng.choice([1, 3, 4, 5, 8, 30, 49, 50, 51, 120, 400]))
            + passage * (rng.random() < 0.4)
        ]
        for _ in range(rng.randrange(copies + 1)):
            variant = list(rng.choice(cluster))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(variant) + 1)
                variant[pos : pos + rng.randrange(3)] = random_words(rng.randrange(3))
            cluster.append(variant)
        texts += [
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
            for words in cluster
        ]
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def jaccard_components(
    rows: Sequence[Document], shingle_size: int, threshold: float
) -> Counter:
    """Return a multiset of (doc_id, n_shingles, component_id, n_links) using all-pairs Jaccard similarity."""
    tokenized_docs = [split_words((text or "").translate(_LOWER)) for _, text in rows]
    shingles = [
        set(word_ngrams(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized_docs
    ]
    inverted_index = defaultdict(list)
    cutoff = Fraction(str(threshold))
    neighbors = [set() for _ in rows]
    for i in (node for node, (doc_id, _) in enumerate(rows) if doc_id is not None):
        for j, overlap in Counter(
            j for shingle in shingles[i] for j in inverted_index[shingle]
        ).items():
            if overlap * cutoff.denominator >= cutoff.numerator * (
                len(shingles[i]) + len(shingles[j]) - overlap
            ):
                neighbors[i].add(j)
                neighbors[j].add(i)
        for shingle in shingles[i]:
            inverted_index[shingle].append(i)
    component_ids = {}
    for start in (node for node in range(len(rows)) if node not in component_ids):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        component_ids |= dict.fromkeys(visited, min(rows[node][0] for node in visited))
    return Counter(
        (row[0], len(shingles[i]), component_ids[i], len(neighbors[i]))
        for i, row in enumerate(rows)
    )


def remove_repeated_spans(rows: Sequence[Document], window_size: int) -> Counter:
    """Return a multiset of (doc_id, n_words, n_removed, space-joined remaining words) using an index of all windows."""
    min_id_by_window, result = {}, Counter()
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: row[0],
        reverse=True,
    ):
        min_id_by_window.update(
            (" ".join(window), doc_id)
            for window in word_ngrams(split_words(text), window_size)
        )
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(word_ngrams(words, window_size)):
            if doc_id is not None and min_id_by_window[" ".join(window)] < doc_id:
                removed_positions.update(range(start, start + window_size))
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), cleaned_text] += 1
    return result


def leaks(
    rows: Sequence[Document],
    items: Sequence[Document],
    shingle_size: int,
    threshold: float,
) -> Counter:
    """Return a multiset of (doc_id, item_id, containment) by checking every benchmark item against every document."""
    matches = Counter()
    item_words = [
        (item_id, re.findall(r"[^\W_]+", (text or "").lower()))
        for item_id, text in set(items)
    ]
    item_shingles = [
        (item_id, set(word_ngrams(words, min(shingle_size, len(words)))))
        for item_id, words in item_words
        if words
    ]
    for doc_id, text in set(rows):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        doc_shingles = {
            ngram for n in range(1, shingle_size + 1) for ngram in word_ngrams(words, n)
        }
        for item_id, shingles in item_shingles:
            if Fraction(len(shingles & doc_shingles), len(shingles)) >= Fraction(
                str(threshold)
            ):
                matches[
                    doc_id, item_id, len(shingles & doc_shingles) / len(shingles)
                ] += 1
    return matches
