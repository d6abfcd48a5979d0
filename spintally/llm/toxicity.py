"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

The grammar has built-in English patterns and words. Training on labels adds a corpus-specific lexicon of insults,
in any language, and a logistic regression that maps a text's matched clauses to its probability of being toxic.
Scoring is a single map-side pass. Null text is treated as empty, and each row is scored independently.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spintally.functions.columns import evaluate_once
from spintally.llm.additive import sigmoid
from spintally.llm.batches import make_text_udf
from spintally.llm.examples import sample_labelled_texts
from spintally.llm.frames import temporary_tables
from spintally.llm.grammar import STEM_LENGTHS, STEM_MARK, Grammar
from spintally.operators.joins import broadcast_join_if_small
from spintally.operators.tasks import Columns
from spintally.sources.scratch import materialize

Clauses = Sequence[tuple[int, int, float]]

# Prior mean of the coefficients, in order: intercept, log total clause weight, maximum clause weight, and log
# weight per 100 words. Under this prior, one targeted or two untargeted insults make a text toxic.
_PRIOR_COEFFICIENTS = (-4.0, 3.0, 1.0, 0.0)
_NEWTON_STEPS = 50

# A term is an insult if it meets both a minimum lift (frequency in toxic versus clean texts) and a minimum
# log-likelihood ratio. About one term in a million reaches this ratio by chance.
_MIN_LIFT, _MIN_EVIDENCE = 12.0, 14.0
_MIN_TOXIC_TEXTS = 3

_WORD_PATTERN = r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)?"


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. The defaults give an English model that needs no training."""

    grammar: Grammar = field(default_factory=Grammar)
    curve: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def judge(self, texts: pa.Array) -> Columns:
        clauses, features = _match_and_featurize(self.grammar, texts)
        return {"score": sigmoid(features @ self.curve), "clauses": clauses}


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a model on at most `max_examples` documents that `labels` (doc_id, label) marks as 1 or 0.

    Every word and stem in the sample is evaluated. `max_terms` caps the lexicon, which is sent to every
    task. If more terms qualify as insults, those with the highest log-likelihood ratio are kept.
    """
    with temporary_tables(docs.sparkSession, "examples") as store:
        examples = store(sample_labelled_texts(docs, labels, max_examples))
        grammar = Grammar(
            _learn_insults(examples, store(_count_words_by_label(examples)), max_terms)
        )
        features_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: {"x": list(_match_and_featurize(grammar, texts)[1])},
            "x array<double>",
        )
        training_data = (
            examples.select("doc_id", "label", features_udf("text")["x"].alias("x"))
            .toArrow()
            .sort_by("doc_id")
        )
    features = np.reshape(
        training_data["x"].to_pylist(), (-1, len(_PRIOR_COEFFICIENTS))
    )
    return ToxicityModel(
        grammar, _fit_logistic_regression(features, training_data["label"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's doc_id, score and matched `clauses`, with zero-based start and end character offsets."""
    return docs.select(
        "doc_id", _toxicity_column(docs, model).alias("judgement")
    ).select("doc_id", "judgement.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns."""
    return docs.filter(_toxicity_column(docs, model)["score"] < threshold)


def _toxicity_column(docs: DataFrame, model: ToxicityModel) -> Column:
    schema = "score double, clauses array<struct<start: int, end: int, weight: double>>"
    return make_text_udf(docs.sparkSession, model.judge, schema)("text")


def _match_and_featurize(
    grammar: Grammar, texts: pa.Array
) -> tuple[list[Clauses], np.ndarray]:
    """Return the matched clauses and the feature vector of each text."""
    strings = texts.fill_null("").to_pylist()
    clauses = [list(grammar.matched_clauses(text)) for text in strings]
    return clauses, np.array(
        [_extract_features(text, matched) for text, matched in zip(strings, clauses)]
    )


def _extract_features(text: str, clauses: Clauses) -> tuple[float, ...]:
    if not clauses:
        return 1.0, 0.0, 0.0, 0.0
    weights = [weight for _, _, weight in clauses]
    length_norm = max(len(text.split()) / 100, 1)
    return (
        1.0,
        math.log1p(sum(weights)),
        max(weights),
        math.log1p(sum(weights) / length_norm),
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with a unit normal prior around `_PRIOR_COEFFICIENTS`."""
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (labels - probs) - (coefficients - _PRIOR_COEFFICIENTS)
        step = np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features + np.eye(len(coefficients)),
            gradient,
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)


def _explode_terms() -> Column:
    """Explode `word` into one row for the word itself and one for each of its stems."""
    stems = [
        F.when(
            F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit(STEM_MARK))
        )
        for n in STEM_LENGTHS
    ]
    return F.explode(F.array_compact(F.array("word", *stems))).alias("term")


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    tokens = examples.select("label", F.explode(_words()).alias("word"))
    return tokens.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )


def _learn_insults(
    examples: DataFrame, word_counts: DataFrame, max_terms: int
) -> list[str]:
    """Return the words and stems that distinguish toxic texts from clean ones.

    Candidates are selected by raw frequency, then recounted by distinct context (previous and next word),
    so that harmless words in a heavily duplicated toxic text are not mistaken for insults.
    """
    toxic_total, clean_total = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return []
    base_odds = toxic_total / clean_total
    terms = word_counts.select("*", _explode_terms())
    term_counts = terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    # Use a lower lift threshold in the first pass, since duplicate clean texts still count against a term here.
    candidates = materialize(
        _filter_discriminative_terms(term_counts, base_odds, _MIN_LIFT / 3).select(
            "term"
        ),
        "terms",
    )
    word_terms = broadcast_join_if_small(terms, candidates, ["term"]).select(
        "word", "term"
    )
    tokens = examples.select("doc_id", "label", evaluate_once(words=_words())).select(
        "*", F.posexplode("words").alias("place", "word")
    )
    context_hash = F.expr(
        "xxhash64(get(words, place - 1), word, get(words, place + 1))"
    ).alias("context")
    term_contexts = tokens.select("doc_id", "label", "word", context_hash).join(
        materialize(word_terms, "terms"), "word"
    )
    term_stats = term_contexts.groupBy("term").agg(
        F.expr("count(DISTINCT context) FILTER (WHERE label = 1) AS toxic"),
        F.expr("count(DISTINCT context) FILTER (WHERE label = 0) AS clean"),
        F.expr("count(DISTINCT doc_id) FILTER (WHERE label = 1) AS toxic_texts"),
        F.expr("count(DISTINCT doc_id) FILTER (WHERE label = 0) AS clean_texts"),
    )
    frequent_terms = term_stats.filter(
        F.col("toxic_texts") >= F.greatest("clean_texts", F.lit(_MIN_TOXIC_TEXTS))
    )
    insults = _filter_discriminative_terms(
        frequent_terms, base_odds, _MIN_LIFT
    ).orderBy(F.desc("evidence"), "term")
    return _prune_redundant_stems(insults.take(max_terms), base_odds)


def _filter_discriminative_terms(
    terms: DataFrame, base_odds: float, min_lift: float
) -> DataFrame:
    """Keep statistically significant terms whose toxic-to-clean ratio is at least `min_lift` times `base_odds`."""

    def llr_component(count_column: str, expected_share: float) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * expected_share
        return F.coalesce(
            F.col(count_column) * F.log(F.col(count_column) / expected), F.lit(0.0)
        )

    log_likelihood_ratio = llr_component(
        "toxic", base_odds / (1 + base_odds)
    ) + llr_component("clean", 1 / (1 + base_odds))
    high_lift_terms = terms.filter(
        F.col("toxic") >= min_lift * base_odds * F.col("clean")
    )
    return high_lift_terms.withColumn("evidence", log_likelihood_ratio).filter(
        F.col("evidence") >= _MIN_EVIDENCE
    )


def _prune_redundant_stems(terms: Sequence[Row], base_odds: float) -> list[str]:
    """Return the words, plus the stems that still qualify after subtracting the counts of longer selected terms."""
    selected = []
    covered_counts = defaultdict(lambda: np.zeros(2))
    for row in sorted(
        terms, key=lambda row: (row.term.endswith(STEM_MARK), -len(row.term))
    ):
        toxic_count, clean_count = residual_counts = (
            row.toxic,
            row.clean,
        ) - covered_counts[row.term]
        if toxic_count >= max(_MIN_TOXIC_TEXTS, _MIN_LIFT * base_odds * clean_count):
            selected.append(row.term)
            term_text = row.term.removesuffix(STEM_MARK)
            for stem in {term_text[:length] + STEM_MARK for length in STEM_LENGTHS}:
                covered_counts[stem] += residual_counts
    return sorted(selected)
