"""Queries that run each operator with production settings on a folder of `<name>.parquet` tables.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark` (item_id,
text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.llm.chat import format_conversations
from spintally.llm.decontamination import find_leaks
from spintally.llm.exact import find_exact_duplicates, without_white_space
from spintally.llm.examples import in_fold
from spintally.llm.jaccard import find_jaccard_components
from spintally.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from spintally.llm.quality import score_quality, train_quality
from spintally.llm.substrings import remove_repeated_passages
from spintally.llm.tokens import count_tokens
from spintally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from spintally.llm.urls import classify_urls, build_rule_table

# The fold excluded from training for each classifier, as (remainder, number of folds).
QUALITY_HOLD_OUT = (1, 3)
TOXICITY_HOLD_OUT = (0, 5)

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def token_counts(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 2,048-token context window."""
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return count_tokens(read_table(spark, folder, "documents"), path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    return plan_training_mix(read_table(spark, folder, "documents")).report()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(*QUALITY_HOLD_OUT)
    model = train_quality(
        docs, _read_training_labels(spark, folder, "quality", is_held_out)
    )
    return _select_predictions(score_quality(docs, model), is_held_out)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with the assistant spans as its loss mask."""
    return format_conversations(read_table(spark, folder, "conversations"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels from training."""
    docs = read_table(spark, folder, "documents")
    scores = score_toxicity(docs, build_toxicity_model(spark, docs, folder))
    return _select_predictions(
        scores, in_fold(*TOXICITY_HOLD_OUT), F.size("clauses").alias("n_clauses")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by its matching URL rule, falling back to host reputation."""
    return classify_urls(
        read_table(spark, folder, "pages"), build_rule_table(spark, URL_RULES)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return doc_id, item_id and containment where a document has at least 80% of a benchmark item's 5-word shingles."""
    leaks = find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return leaks.select("document.doc_id", "item_id", "containment")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and degree, linking at Jaccard similarity >= 0.85 on 4-word shingles."""
    return find_jaccard_components(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents, and return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=50
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    digest = F.sha2(without_white_space(F.coalesce("text", F.lit(""))), 256).alias(
        "text_sha256"
    )
    duplicates = find_exact_duplicates(
        read_table(spark, folder, "documents").select("doc_id", "text", digest)
    )
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus word count, cycling source weights through 3, 1 and 2, capped at two epochs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2
    )


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Train a toxicity model on `docs` and the labels in `folder`, excluding the held-out fold."""
    return train_toxicity(
        docs, _read_training_labels(spark, folder, "toxic", in_fold(*TOXICITY_HOLD_OUT))
    )


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, is_held_out: Column
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(
    scores: DataFrame, is_held_out: Column, *extra_cols: Column
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
