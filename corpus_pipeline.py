"""Build a training mix from raw documents with toxicity filtering, deduplication and decontamination.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES contains `documents`, `labels` and `benchmark` as `<name>.parquet`, and OUTPUT must not exist yet.
Every stage except the last only filters rows, preserving their values and schema. Empty input produces
empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from spintally.llm.decontamination import drop_contaminated, find_leaks
from spintally.llm.exact import drop_exact_duplicates
from spintally.llm.jaccard import drop_near_duplicates
from spintally.llm.queries import read_table, build_toxicity_model, plan_training_mix
from spintally.llm.toxicity import drop_toxic
from spintally.session import build_session
from spintally.sources.scratch import IterationCheckpointer


def without_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or higher. Null text is scored as an empty string."""
    return drop_toxic(docs, build_toxicity_model(spark, docs, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text. Null and blank texts count as duplicates of each other."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Rows with no words or no id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing at least 80% of a benchmark item's 5-word shingles. Rows with no words are kept."""
    leaks = find_leaks(
        docs, read_table(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    )
    return drop_contaminated(docs, leaks)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the mix weights, numbering copies in `repetition`. Null counts as a separate source."""
    return plan_training_mix(docs).repeat(docs)


STAGES = [
    ("toxicity", without_toxic_texts),
    ("exact_dedup", without_copies),
    ("jaccard_dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark, "corpus")
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
