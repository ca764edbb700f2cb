"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of terms, each a lookup table over the bins of one or two features. Training uses cyclic
gradient boosting: each term in turn is updated with a shallow tree scaled by the learning rate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink the values of leaves with few rows.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    Attributes:
        bins: Maximum number of quantile bins for a main-effect term.
        pair_bins: Maximum number of quantile bins per feature for an interaction term.
        pairs: Number of interaction terms. The pairs that best explain the main-effect residuals are selected.
        cycles: Number of boosting rounds per term.
        rate: Learning rate applied to each tree.
    """

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 40
    rate: float = 0.05


@dataclass
class Term:
    """A lookup table of log odds over the bins of one or two features."""

    features: tuple[int, ...]
    cuts: Sequence[np.ndarray]
    table: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], all_cuts: Sequence[np.ndarray]) -> Term:
        cuts = [all_cuts[feature] for feature in features]
        return cls(
            features, cuts, np.zeros([len(feature_cuts) + 1 for feature_cuts in cuts])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(cuts, values[:, feature])
            for feature, cuts in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    intercept: float
    terms: Sequence[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each feature row."""
        logits = np.full(len(values), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(values))
        return _sigmoid(logits)

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit the main effects, then the pairwise interactions. With no training rows, the model always predicts 0.5."""
        if not len(labels):
            return cls(0.0, [])
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        trainer = _Trainer(values, labels, intercept, config)
        main_cuts = _quantile_bin_edges(values, config.bins)
        pair_cuts = _quantile_bin_edges(values, config.pair_bins)
        main_effects = [
            Term.empty((feature,), main_cuts) for feature in range(len(main_cuts))
        ]
        trainer.boost(main_effects, _fit_interval_tree)
        candidates = [
            Term.empty(pair, pair_cuts)
            for pair in combinations(range(len(pair_cuts)), 2)
        ]
        interactions = sorted(
            candidates, key=trainer.interaction_strength, reverse=True
        )[: config.pairs]
        trainer.boost(interactions, _fit_quadrant_tree)
        return cls(intercept, main_effects + interactions)


class _Trainer:
    def __init__(
        self,
        values: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        config: BoostingConfig,
    ) -> None:
        self._values = values
        self._labels = labels
        self._boosting = config
        self._logits = np.full(len(labels), intercept)

    def boost(
        self, terms: Sequence[Term], fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        term_cells = [(term, term.cells(self._values)) for term in terms]
        for _ in range(self._boosting.cycles):
            for term, cells in term_cells:
                update = self._boosting.rate * fit_tree(self._histogram(term, cells))
                term.table += update
                self._logits += update.take(cells)

    def interaction_strength(self, pair: Term) -> float:
        return _quadrant_gains(self._histogram(pair, pair.cells(self._values))).max()

    def _histogram(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Return the per-cell sums of residuals and log-loss Hessians, stacked along the first axis."""
        predicted = _sigmoid(self._logits)
        row_stats = self._labels - predicted, predicted * (1 - predicted)
        return np.stack(
            [
                np.bincount(cells, stat, term.table.size).reshape(term.table.shape)
                for stat in row_stats
            ]
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> list[np.ndarray]:
    return [
        np.unique(np.quantile(column, np.arange(1, num_bins) / num_bins))
        for column in values.T
    ]


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)


def _fit_leaf(histogram: np.ndarray) -> np.ndarray:
    return np.full(
        histogram.shape[1:],
        histogram[0].sum() / (histogram[1].sum() + _L2_REGULARIZATION),
    )


def _fit_interval_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    if depth == 0 or histogram.shape[1] == 1:
        return _fit_leaf(histogram)
    left_sums = histogram.cumsum(axis=1)
    split_index = (
        1 + (_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums))[:-1].argmax()
    )
    return np.concatenate(
        [
            _fit_interval_tree(child, depth - 1)
            for child in np.split(histogram, [split_index], axis=1)
        ]
    )


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain from splitting both features after each cell."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return (
        _gain(top_left)
        + _gain(top - top_left)
        + _gain(left - top_left)
        + _gain(total - top - left + top_left)
    )


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits each of two features once and return the Newton step for each cell."""
    row, column = np.unravel_index(
        _quadrant_gains(histogram).argmax(), histogram.shape[1:]
    )
    halves = np.split(histogram, [row + 1], axis=1)
    return np.block(
        [
            [_fit_leaf(quadrant) for quadrant in np.split(half, [column + 1], axis=2)]
            for half in halves
        ]
    )
