"""Exact deduplication by progressive refinement.

Documents are grouped by length, groups with multiple rows are split by a prefix hash, and only the remaining
duplicate candidates are hashed in full. The first two stages shuffle only three numbers per document, and
documents they identify as unique never have their full text hashed or compared.

Two texts are duplicates if they are identical after removing whitespace; null is treated as empty. Exactly
one row is kept per duplicate group: the one with the most characters, then the smallest id, with null ids
last. Remaining ties, such as identical rows, are broken arbitrarily.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.llm.frames import wrap_row, join_texts, null_safe_id, temporary_tables
from spintally.llm.words import WHITESPACE
from spintally.operators.joins import broadcast_join_if_small, join_salted
from spintally.sources.scratch import materialize

Normalizer = Callable[[Column], Column]

_PREFIX_BYTES = 128


def without_white_space(text: Column) -> Column:
    """Remove whitespace from the text. This is the default normalizer."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def find_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = without_white_space
) -> DataFrame:
    """Return every row without its text, adding its duplicate group's keep_id and group_size, and a kept flag.

    Input columns with those three names are replaced.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    candidate_ids = _find_candidate_ids(docs, normalize)
    singletons = broadcast_join_if_small(
        wrap_row(docs.drop("text"), null_safe_id()), candidate_ids, ["id"], "left_anti"
    )
    # Materialize the tie-breaking row numbers before using them, so a task retry cannot change them.
    unique_rank = F.col("rank").withField("row_no", F.monotonically_increasing_id())
    candidates = _hash_candidates(_mark_candidates(docs, candidate_ids), normalize)
    hashed = materialize(
        candidates.withColumns(
            {"row": F.col("row").dropFields("text"), "rank": unique_rank}
        ),
        "copies",
    )
    groups = hashed.groupBy("digest").agg(
        F.min("rank").alias("best"), F.count("*").alias("group_size")
    )
    annotated = join_salted(hashed, groups, ["digest"]).selectExpr(
        "row.*",
        "best.doc_id AS keep_id",
        "group_size",
        "rank.row_no = best.row_no AS kept",
    )
    return annotated.union(singletons.selectExpr("row.*", "row.doc_id", "1L", "true"))


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = without_white_space
) -> DataFrame:
    """Deduplicate rows by normalized text, preserving all columns."""
    marked_docs = _mark_candidates(docs, _find_candidate_ids(docs, normalize))
    deduplicated = (
        _hash_candidates(marked_docs, normalize)
        .groupBy("digest")
        .agg(F.min_by("row", "rank").alias("row"))
    )
    return (
        marked_docs.filter("survives IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _content(text: str, normalize: Normalizer) -> Column:
    return normalize(F.coalesce(text, F.lit(""))).cast("binary")


def _find_candidate_ids(docs: DataFrame, normalize: Normalizer) -> DataFrame:
    """Return the ids of rows that share both their normalized length and prefix hash with another row."""
    fingerprints = docs.select(
        null_safe_id(), _content("text", normalize).alias("content")
    ).selectExpr(
        "id",
        "length(content) AS length",
        f"xxhash64(substring(content, 1, {_PREFIX_BYTES})) AS prefix",
    )
    with temporary_tables(docs.sparkSession, "outlines") as checkpoint:
        same_length = checkpoint(
            _filter_duplicate_keys(checkpoint(fingerprints), ["length"])
        )
        same_prefix = _filter_duplicate_keys(same_length, ["length", "prefix"])
        return materialize(
            same_prefix.select("id", F.lit(True).alias("survives")).distinct(),
            "survivors",
        )


def _mark_candidates(docs: DataFrame, candidate_ids: DataFrame) -> DataFrame:
    return join_texts(wrap_row(docs, null_safe_id()), candidate_ids, ["id"], "left")


def _hash_candidates(marked_docs: DataFrame, normalize: Normalizer) -> DataFrame:
    """Return candidate rows with a digest of their full content and a rank that is lowest for the row to keep."""
    rank = F.expr(
        "struct(-coalesce(length(row.text), 0) AS shortness, row.doc_id IS NULL AS nameless, row.doc_id)"
    )
    digest = F.unhex(F.sha2(_content("row.text", normalize), 256))
    return marked_docs.filter("survives").select(
        "row", digest.alias("digest"), rank.alias("rank")
    )


def _filter_duplicate_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys = df.groupBy(*key_cols).count().filter("count > 1").drop("count")
    return join_salted(df, duplicate_keys, key_cols, "left_semi")
