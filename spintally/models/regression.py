"""Fit small linear models on Spark and apply them as native column expressions.

Both models use L2 regularization about as strong as one training example. The same code path therefore
handles any number of examples, including zero, and every example is used in full.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_STEPS = 100

# Median regression stops when an iteration reduces the loss by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    def value(self) -> Column:
        terms = (
            F.col(name) * coefficient for name, coefficient in self.coefficients.items()
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Return the sigmoid of the linear predictor, clipped so the result stays strictly between 0 and 1."""
        return 1 / (
            1 + F.exp(-F.least(F.greatest(self.value(), F.lit(-20.0)), F.lit(20.0)))
        )


def fit_logistic(examples: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit a logistic regression to a `label` of 0 or 1, using `weight` as the sample weight.

    One pseudo-example per class, with mean features and weight 0.5, keeps the odds finite if a class is absent.
    """
    examples = materialize(
        examples.filter("weight > 0").select(*features, "label", "weight"), "examples"
    )
    *means, total_weight = examples.selectExpr(
        *[f"nvl(avg({name}), 0)" for name in features], "nvl(sum(weight), 0)"
    ).first()
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        *map(F.lit, means), "id", F.lit(0.5)
    )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples.union(pseudo_examples))
    model = LogisticRegression(
        weightCol="weight", regParam=1 / (total_weight + 1), maxIter=MAX_STEPS, tol=1e-5
    ).fit(assembled)
    warn_if_not_converged("logistic regression", model.summary.totalIterations)
    return LinearModel(
        model.intercept,
        dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
    )


def fit_median(
    examples: DataFrame, features: Sequence[str], resolution: float
) -> LinearModel:
    """Fit a numeric `label` by least absolute error, smoothed for errors below `resolution` (Huber loss).

    The loss is robust to outliers. Each step of iteratively reweighted least squares runs a single aggregation.
    """
    examples = materialize(examples.select(*features, "label"), "examples")
    terms = ["1", *features]
    moments = ", ".join(
        f"nvl(sum(weight * {left} * {right}), 0)"
        for left in terms
        for right in (*terms, "label")
    )
    huber_loss = "nvl(sum(1 / weight + weight * error * error), 0)"
    model = LinearModel(0.0, dict.fromkeys(features, 0.0))
    previous_loss = np.inf
    for iteration in range(1, MAX_STEPS + 1):
        errors = examples.withColumn("error", F.abs(F.col("label") - model.value()))
        weighted = errors.withColumn(
            "weight", 1 / F.greatest("error", F.lit(resolution))
        )
        sums, loss = weighted.selectExpr(f"array({moments})", huber_loss).first()
        if loss >= (1 - _CONVERGENCE_TOLERANCE) * previous_loss:
            break
        system = np.reshape(sums, (len(terms), -1))
        intercept, *coefficients = np.linalg.solve(
            system[:, :-1] + np.eye(len(terms)), system[:, -1]
        ).tolist()
        model = LinearModel(intercept, dict(zip(features, coefficients)))
        previous_loss = loss
    warn_if_not_converged("median regression", iteration)
    return model


def warn_if_not_converged(model_name: str, iterations: int) -> None:
    if iterations >= MAX_STEPS:
        log.warning(
            "the %s had not settled after %d steps; its last state is used",
            model_name,
            iterations,
        )
