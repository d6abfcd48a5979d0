"""Tests that per-source targets are proportional to weights up to the epoch caps, and that sampling meets them."""

import pytest
from pyspark.sql import functions as F

from spintally.llm.mixing import assign_cyclic_weights, plan_mix
from spintally.llm.queries import source_mix
from tests.llm.plain import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    to_multiset,
    split_words,
)
from tests.support import values


def water_filling_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets by binary search on the water-filling level."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        targets = [
            min(level * weight, max_epochs * size)
            for size, weight in zip(sizes, weights)
        ]
        low, high = (
            (level, high) if sum(targets) < budget * sum(sizes) else (low, level)
        )
    return targets


def aggregate_by_source(report_df):
    agg_exprs = [
        "sum(size)",
        "max(source_size)",
        "max(target)",
        "sum(taken)",
        "max(size)",
    ]
    return zip(
        *report_df.groupBy("source")
        .agg(*map(F.expr, agg_exprs))
        .orderBy(F.asc_nulls_last("source"))
        .collect()
    )


def test_sample_mix_meets_targets_within_half_a_document(spark, sample_dir):
    report_df = source_mix(spark, sample_dir)
    _, sizes, source_sizes, targets, sampled_words, max_doc_sizes = aggregate_by_source(
        report_df
    )
    assert sizes == source_sizes and targets == pytest.approx(
        water_filling_targets(sizes, [3, 1, 2] * 9, 1.5, 2)
    )
    assert all(
        abs(words - target) <= size / 2
        for words, target, size in zip(sampled_words, targets, max_doc_sizes)
    )
    assert report_df.filter(
        "abs(repetitions - target / source_size) >= 1 OR taken > 2 * size"
    ).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_redistributes_capped_budget_and_sampling_depends_only_on_seed(spark):
    source_expr = "CASE WHEN id < 10 THEN 'a' WHEN id < 1500 THEN 'b' WHEN id < 1600 THEN 'unweighted' END AS source"
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'two words' AS text", source_expr
    )
    weight_rows = [("a", 100.0), ("b", 1.0), (None, 0.5), (None, 0.5), ("absent", 9.0)]
    weights_df = spark.createDataFrame(weight_rows, ["source", "weight"])
    baseline_df, repartitioned_df, reseeded_df = (
        plan_mix(df, weights_df, max_epochs=2.5, seed=seed).report()
        for df, seed in ((docs_df, 0), (docs_df.repartition(3), 0), (docs_df, 1))
    )
    *_, targets, sampled_words, _ = aggregate_by_source(baseline_df)
    assert targets == sampled_words == (50, 7450, 0, 32_500)
    assert (
        to_multiset(baseline_df, "*")
        == to_multiset(repartitioned_df, "*")
        != to_multiset(reseeded_df, "*")
    )


def test_edge_case_rows_are_sized_and_repeated_when_budget_exceeds_all_caps(spark):
    source_expr = F.expr(
        "CASE WHEN doc_id BETWEEN 9001 AND 9003 THEN 'blank' WHEN doc_id > 9005 THEN 'rest' END"
    )
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumns(
        {"source": source_expr, "repetition": F.lit("clash")}
    )
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]), budget=9, max_epochs=2)
    expected_sizes = [
        (doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(
        to_multiset(mix.report(), "doc_id", "size").elements(), key=str
    ) == sorted(expected_sizes, key=str)
    assert (
        mix.report().filter("taken <> 2 * size OR target <> 2 * source_size").isEmpty()
    )
    expected_df = docs_df.filter("NOT source <=> 'blank'").withColumn(
        "repetition", F.explode(F.lit([1, 2]))
    )
    assert to_multiset(mix.repeat(docs_df), "*") == to_multiset(expected_df, "*")


def test_empty_texts_respect_epoch_cap_and_zero_weight(spark):
    docs_df = spark.range(400).selectExpr(
        "id AS doc_id",
        "IF(id < 2, 'two words', '') AS text",
        "IF(id % 2 = 0, 'capped', 'unweighted') AS source",
    )
    mix = plan_mix(
        docs_df,
        spark.createDataFrame([("capped", 1.0)], ["source", "weight"]),
        budget=9,
        max_epochs=2,
    )
    assert to_multiset(mix.report(), "source", "repetitions") == {
        ("capped", 2): 200,
        ("unweighted", 0): 200,
    }


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = spark.createDataFrame(
        [(source,) for source in ("a", None, "🙂", "B", "\uffee", "", "a")],
        "source string",
    )
    weights = dict(
        values(assign_cyclic_weights(docs_df, (3, 1, 2)), "source", "weight")
    )
    assert weights == {"": 3, "B": 1, "a": 2, "\uffee": 3, "🙂": 1, None: 2}


@pytest.mark.parametrize("doc_id", ["NULL", "7"], ids=["no id", "one id"])
def test_meets_target_with_null_or_duplicate_ids(spark, doc_id):
    docs_df = spark.range(1000).selectExpr(
        f"bigint({doc_id}) AS doc_id", "'text ' || id AS text", "'web' AS source"
    )
    mix = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, (1,)), budget=1.5, max_epochs=2
    )
    assert mix.report().selectExpr("sum(taken)", "max(target)").first() == (
        3000,
        3000.0,
    )
    assert mix.repeat(docs_df).count() == 1500
