"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log-odds are a sum of lookup tables: one per binned feature, and one per selected feature pair. The tables
are trained by cyclic boosting: each round fits one shallow tree per table to the histogram of the current
residuals. A tree over bins is itself a lookup table, so the individual trees do not need to be stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink leaves with few samples towards 0.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for model size and training."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    rounds: int = 60
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature, and the bin edges for each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            edges.searchsorted(values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_additive(
    values: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairs that best explain the residuals. With no samples, the model predicts 0.5."""
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    log_odds = np.full(len(labels), intercept)
    features = range(values.shape[1])
    main_effects = _init_terms(
        values, [(feature,) for feature in features], config.bins
    )
    _boost(main_effects, values, labels, log_odds, config)
    probs = sigmoid(log_odds)
    interactions = _init_terms(
        values, list(combinations(features, 2)), config.pair_bins
    )
    interactions.sort(
        key=lambda term: -_fit_shallow_tree(
            _build_histogram(term, term.cells(values), labels, probs)
        )[0]
    )
    del interactions[config.pairs :]
    _boost(interactions, values, labels, log_odds, config)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _init_terms(
    values: np.ndarray, feature_sets: Sequence[tuple[int, ...]], num_bins: int
) -> list[Term]:
    feature_edges = [_quantile_edges(column, num_bins) for column in values.T]
    term_edges = [
        tuple(feature_edges[feature] for feature in features)
        for features in feature_sets
    ]
    return [
        Term(features, edges, np.zeros([len(axis) + 1 for axis in edges]))
        for features, edges in zip(feature_sets, term_edges)
    ]


def _quantile_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute approximately equal-frequency bin edges, each midway between two observed values."""
    unique_values, counts = np.unique(column, return_counts=True)
    bin_indices = (np.cumsum(counts) - counts) * num_bins // max(len(column), 1)
    return ((unique_values[:-1] + unique_values[1:]) / 2)[np.diff(bin_indices) > 0]


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating the terms' tables and `log_odds` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(config.rounds):
        for term, cells in zip(terms, cells_by_term):
            step = (
                config.learning_rate
                * _fit_shallow_tree(
                    _build_histogram(term, cells, labels, sigmoid(log_odds))
                )[1]
            )
            term.table[...] += step
            log_odds += step.take(cells)


def _build_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the residuals and log-loss Hessians per cell, and stack the two along axis 0."""
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _fit_shallow_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and lookup table of the best tree with one split per feature on each root-to-leaf path."""
    if histogram.ndim == 2:
        return _fit_stump(histogram)
    row_first_fit, (gain, table) = _fit_depth_two_tree(histogram), _fit_depth_two_tree(
        histogram.swapaxes(1, 2)
    )
    return row_first_fit if row_first_fit[0] >= gain else (gain, table.T)


def _compute_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain of splitting after each bin along the last axis."""
    left = histogram.cumsum(-1)
    return sum(
        residual**2 / (hessian + _L2_PENALTY)
        for residual, hessian in (left, left[..., -1:] - left)
    )


def _fit_stump(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    gains = _compute_split_gains(histogram)
    table = np.empty(histogram.shape[1])
    for leaf in (slice(gains.argmax() + 1), slice(gains.argmax() + 1, None)):
        residual, hessian = histogram[:, leaf].sum(1)
        table[leaf] = residual / (hessian + _L2_PENALTY)
    return gains.max(), table


def _fit_depth_two_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Split on the row axis, then split each child on the column axis. All three splits are chosen jointly."""
    left = histogram.cumsum(1)
    right = left[:, -1:] - left
    gains = _compute_split_gains(left).max(-1) + _compute_split_gains(right).max(-1)
    split = gains.argmax()
    is_left = np.arange(len(gains))[:, None] <= split
    return gains[split], np.where(
        is_left, _fit_stump(left[:, split])[1], _fit_stump(right[:, split])[1]
    )
