"""Tests for the additive model, text feature extraction and classifier accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from spintally.llm.additive import BoostingConfig, fit_additive
from spintally.llm.examples import sample_labelled_texts
from spintally.llm.quality import FEATURES, measure_texts, score_quality, train_quality
from spintally.llm.queries import quality_scores, read_table
from tests.llm.plain import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import get_physical_plan, values


def test_learning_xor_requires_pairwise_interaction_term():
    features = np.random.default_rng(1).normal(size=(4000, 5))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    baseline, pairwise = (
        fit_additive(features[:3000], labels[:3000], BoostingConfig(pairs=pairs))
        for pairs in (0, 1)
    )
    accuracies = [
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in (baseline, pairwise)
    ]
    assert (
        pairwise.terms[-1].features == (1, 3)
        and accuracies[0] < 0.6 < 0.95 < accuracies[1]
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([1], 0.7, 1), ([0] * 9, 0, 0.1)]
)
def test_predicts_prior_for_empty_or_single_class_training_data(labels, low, high):
    model = fit_additive(np.ones((len(labels), 3)), np.array(labels))
    assert low <= model.probabilities(np.zeros((1, 3)))[0] <= high


def test_features_cover_full_text_and_are_independent_of_batch():
    texts = ["a b a b a.\na b a b a.", None, "fine " * 20_000 + "### " * 20_000, ""]
    features = measure_texts(pa.array(texts))
    assert tuple(features) == FEATURES and features["words"].tolist() == [
        10,
        0,
        40_000,
        0,
    ]
    expected_first_row = {
        "repeated_words": 0.7,
        "commonest_word": 0.4,
        "repeated_lines": 0.5,
        "finished_lines": 1,
    }
    assert {
        name: features[name][0] for name in expected_first_row
    } == expected_first_row
    assert features["words_starting_in_marks"][2] == 0.5
    for i, text in enumerate(texts):
        row_features = measure_texts(pa.array([text], pa.string()))
        assert [row_features[name][0] for name in FEATURES] == pytest.approx(
            [features[name][i] for name in FEATURES]
        )


def test_classifies_held_out_documents_without_shuffle(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert held_out_df.selectExpr(
        "count(*) > 100 AND avg(int(predicted = quality)) > 0.97"
    ).first()[0]
    assert (
        "Exchange" not in get_physical_plan(scores_df)
        and get_physical_plan(scores_df).count("ArrowEvalPython") == 1
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    label_rows = [
        (9001, 0),
        (9008, 0),
        (9010, 1),
        (9010, 0),
        (9011, 1),
        (9004, None),
        (9005, 7),
        (None, 1),
        (1, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    assert values(
        sample_labelled_texts(docs_df, labels_df, 100), "doc_id", "label"
    ) == [(9001, 0), (9008, 0), (9010, 1), (9011, 1)]
    scores = values(
        score_quality(docs_df, train_quality(docs_df, labels_df)), "doc_id", "score"
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 < score < 1 for _, score in scores
    )
    assert dict(scores)[9001] == dict(scores)[9002] < 0.5 < dict(scores)[9010]


def test_training_sample_respects_max_examples(spark):
    df = spark.range(1000).selectExpr(
        "id AS doc_id", "'text' AS text", "id % 2 AS label"
    )
    assert sample_labelled_texts(df, df, max_examples=50).count() == 50
