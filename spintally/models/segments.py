"""Segment listeners by k-means clustering on their skip, like, dislike and share rates."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spintally.model import LISTENER_KEY, METRIC_NAMES, METRICS
from spintally.models.regression import MAX_STEPS, warn_if_not_converged
from spintally.operators.activity import get_daily_activity
from spintally.session import run_in_parallel
from spintally.sources.scratch import materialize

_RATES = {
    f"{metric.event_type}_rate": metric.name
    for metric in METRICS
    if metric.name != "plays"
}

# k-means can converge to a poor local optimum, so try several seeds and keep the model with the lowest cost.
_SEEDS = (1, 2, 3)


def segment_listeners(
    counts: DataFrame, num_segments: int = 5, min_plays: int = 20
) -> DataFrame:
    """Return the engagement rates and segment of each listener with at least `min_plays` plays.

    Segments are numbered from 0 by ascending skip rate, so their IDs are comparable across runs.
    """
    listeners = materialize(
        get_daily_activity(counts)
        .groupBy(*LISTENER_KEY)
        .agg(*[F.sum(name).alias(name) for name in METRIC_NAMES])
        .filter(F.col("plays") >= max(min_plays, 1))
        .selectExpr(
            *LISTENER_KEY,
            "plays",
            *[f"{total} / plays AS {rate}" for rate, total in _RATES.items()],
        ),
        "listeners",
    )
    if listeners.isEmpty():
        return listeners.withColumn("segment", F.lit(0))
    assembled = VectorAssembler(inputCols=list(_RATES), outputCol="features").transform(
        listeners
    )
    # MLlib would choose the block solver, which fails when there are fewer distinct points than clusters.
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=MAX_STEPS, tol=1e-3, solver="row")
        for seed in _SEEDS
    ]
    fit_tasks = [partial(estimator.fit, assembled) for estimator in estimators]
    model = min(
        run_in_parallel(counts.sparkSession, *fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    warn_if_not_converged("k-means clustering", model.summary.numIter)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(assembled).select(
        *listeners.columns, F.get(segment_ids, "prediction").alias("segment")
    )
