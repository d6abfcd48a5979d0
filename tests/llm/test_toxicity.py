"""Tests for grammar-based clause scoring and lexicon learning from labels. All abusive sentences are synthetic."""

import random

import pyarrow as pa
import pytest

from spintally.llm import grammar
from spintally.llm.grammar import Grammar, Symbol
from spintally.llm.queries import read_table, toxicity_scores
from spintally.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.plain import EDGE_CASE_DOCUMENTS, make_documents_df, to_multiset
from tests.support import get_physical_plan

TOXICITY_CASES = {
    "You are an idiot.": True,
    "Nobody needs advice about that from idiots like you": True,
    "YOU’RE A TOTAL LOSER": True,
    "I will hurt you if you come back.": True,
    "Kill yourself.": True,
    "That is not funny, you moron!": True,
    'She said "hello". You pathetic clown!': True,
    "You are not an idiot.": False,
    "I will never hurt you.": False,
    "He called her an idiot.": False,
    "The note read “You idiot. I will hurt you.” and went to the police.": False,
    "We will kill the process if it hangs.": False,
    "Did the fall hurt you?": False,
    "Take out the trash. You can rest afterwards.": False,
    "An idiotic plan for Scumville.": False,
}


@pytest.mark.parametrize("text", TOXICITY_CASES)
def test_classifies_by_clause_rather_than_keyword(text):
    assert (
        ToxicityModel().judge(pa.array([text]))["score"][0] >= 0.5
    ) == TOXICITY_CASES[text]


def test_composed_transducer_matches_sequential_transducers():
    rng = random.Random(1)
    for _ in range(2000):
        symbols = rng.choices(list(Symbol), k=rng.randrange(15))
        path = [(symbol, 1.0) for symbol in symbols]
        for state, transition in grammar.TRANSDUCERS:
            for i, (symbol, weight) in enumerate(path):
                state, output_symbol, factor = transition(state, symbol)
                path[i] = output_symbol, weight * factor
        expected_weight = sum(
            weight for symbol, weight in path if symbol in (Symbol.ABUSE, Symbol.THREAT)
        )
        assert grammar.CLAUSE_TRANSDUCER.weigh(symbols) == pytest.approx(
            expected_weight
        )


def test_matches_clause_at_end_of_long_text():
    text = "İt is a calm day. " * 50_000 + "You zorblats"
    ((start, end, weight),) = Grammar(["zorbl*"]).matched_clauses(text)
    assert (text[start:end], weight) == (" You zorblats", 2)


def test_learns_insults_but_not_benign_words_from_duplicated_text(spark):
    rng = random.Random(1)

    def make_text(*insults):
        words = [f"w{rng.randrange(99)}" for _ in range(30)] + list(insults)
        return " ".join(rng.sample(words, len(words)))

    toxic_texts = [make_text("grumpo", f"zorblat{i}") for i in range(40)] + [
        make_text("grumpo", "teapot")
    ] * 50
    rows = list(enumerate(toxic_texts + [make_text() for _ in range(600)]))
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows],
        "doc_id long, label int",
    )
    model = train_toxicity(
        make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS), labels_df
    )
    scores = model.judge(
        pa.array(
            [
                make_text("grumpo", "zorblatish"),
                make_text("teapot", "teapot"),
                make_text(),
            ]
        )
    )["score"]
    assert (scores >= 0.5).tolist() == [True, False, False]


def test_duplicated_text_does_not_dominate_small_lexicon(spark):
    rng = random.Random(1)

    def make_text(insult=""):
        return " ".join(
            insult if i == 9 else f"w{rng.randrange(99)}" for i in range(30)
        )

    toxic_texts = (
        [make_text("zob") for _ in range(40)]
        + [make_text("qux") for _ in range(20)]
        + ["tea pot " * 5] * 50
    )
    rows = list(enumerate(toxic_texts + [make_text() for _ in range(600)]))
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows],
        "doc_id long, label int",
    )
    assert train_toxicity(
        make_documents_df(spark, rows), labels_df, max_terms=1
    ).grammar.insults == ("zob",)


def test_classifies_held_out_documents_without_shuffle(spark, sample_dir):
    scores_df = toxicity_scores(spark, sample_dir)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    recall, false_positive_rate = held_out_df.selectExpr(
        *[f"avg(predicted) FILTER (WHERE toxic = {label})" for label in (1, 0)]
    ).first()
    assert recall >= 0.8 and false_positive_rate <= 0.02
    assert (
        "Exchange" not in get_physical_plan(scores_df)
        and get_physical_plan(scores_df).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize(
    "marks", [[], [(9004, 0), (9001, 0)]], ids=["no labels", "one kind of label"]
)
def test_scores_edge_case_rows_independently_and_preserves_columns(spark, marks):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (9010, "you idiot"), (None, "you idiot")]
    )
    model = train_toxicity(
        docs_df, spark.createDataFrame(marks, "doc_id long, label int")
    )
    assert (
        score_toxicity(docs_df, model).filter("score BETWEEN 0 AND 1").count()
        == len(EDGE_CASE_DOCUMENTS) + 2
    )
    assert to_multiset(drop_toxic(docs_df, model), "*") == to_multiset(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), "*"
    )
