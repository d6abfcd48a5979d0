"""Tests for the text queries and the corpus pipeline on sample and empty tables."""

import shutil
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spintally.llm import plain_sql, queries
from spintally.llm.__main__ import main
from tests.llm import plain
from tests.llm.plain import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_multiset,
    split_words,
)
from tests.support import assert_same_rows

TABLES = ("documents", "labels", "benchmark", "pages")


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            table_dir / f"{name}.parquet",
        )
    return str(table_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, plain_sql.EXACT_COPIES_SQL),
        (queries.near_duplicate_components, plain_sql.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.repeated_passage_removal, plain_sql.REPEATED_PASSAGE_REMOVAL_SQL),
    ],
    ids=["exact", "near", "passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_same_rows(query(spark, sample_dir), conn.sql(sql).to_arrow_table())


@pytest.mark.parametrize(
    "query",
    [
        queries.token_counts,
        queries.source_mix,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.benchmark_contamination,
        queries.near_duplicate_components,
        queries.repeated_passage_removal,
        queries.exact_copies,
        corpus_pipeline.run,
    ],
)
def test_query_runs_on_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [(queries.quality_scores, 1, 3), (queries.toxicity_scores, 0, 5)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, sample_dir, tmp_path, query, fold, folds
):
    small_dir = Path(sample_dir).with_name("sf0.001")
    labels = pq.read_table(small_dir / "labels.parquet").to_pylist()
    for row in labels:
        if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold:
            row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copyfile(small_dir / "documents.parquet", tmp_path / "documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, str(small_dir)))


def test_cli_writes_query_result(spark, sample_dir, home):
    main(["chat_texts", "--tables", sample_dir, "--output", home], spark)
    expected_df = (
        queries.read_table(spark, sample_dir, "conversations")
        .select("conv_id")
        .distinct()
    )
    assert_same_rows(spark.read.parquet(home).select("conv_id"), expected_df)


def test_each_stage_drops_same_rows_as_brute_force(spark, sample_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == pq.read_schema(f"{sf_dir}/documents.parquet").names
            stage_inputs.append(dict(docs.select("doc_id", "text").collect()))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mixed_rows = corpus_pipeline.run(spark, sample_dir).collect()
    raw, non_toxic, exact_deduped, near_deduped, decontaminated = stage_inputs
    assert (
        len(raw)
        > len(non_toxic)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
        > 0.6 * len(raw)
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    assert sum(
        row["toxic"] == (row["doc_id"] not in non_toxic) for row in labels
    ) > 0.97 * len(labels)
    ids_by_priority_asc = sorted(
        non_toxic, key=lambda doc_id: (len(non_toxic[doc_id]), -doc_id)
    )
    assert set(exact_deduped) == set(
        {
            "".join(split_words(non_toxic[doc_id])): doc_id
            for doc_id in ids_by_priority_asc
        }.values()
    )
    assert set(near_deduped) == {
        row[2] for row in plain.jaccard_components(list(exact_deduped.items()), 5, 0.8)
    }
    items = queries.read_table(spark, sample_dir, "benchmark").collect()
    assert set(decontaminated) == set(near_deduped) - {
        row[0] for row in plain.leaks(list(near_deduped.items()), items, 5, 0.8)
    }
    assert all(
        decontaminated[row.doc_id] == row.text and row.repetition <= 2
        for row in mixed_rows
    )
    input_word_count = sum(len(split_words(text)) for text in decontaminated.values())
    assert sum(len(split_words(row.text)) for row in mixed_rows) == pytest.approx(
        1.5 * input_word_count, rel=0.01
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_returns_non_empty_subset_of_edge_case_rows(
    spark, sample_dir, name, stage
):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "source", F.expr("IF(doc_id % 2 = 0, 'even', NULL)")
    )
    result_df = stage(spark, docs_df, sample_dir).drop("repetition")
    assert result_df.columns == docs_df.columns and set() < set(
        to_multiset(result_df, "*")
    ) <= set(to_multiset(docs_df, "*"))
