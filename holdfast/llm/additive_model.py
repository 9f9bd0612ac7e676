"""A generalised additive classifier with pairwise interactions, trained by cyclic boosting.

The log-odds are a sum of table lookups: one table per feature, indexed by that feature's bin, and
one per selected feature pair. Boosting cycles through the tables, updating each with a shallow
tree fitted only on that table's features (Lou, Caruana, Gehrke and Hooker, KDD 2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

N_BINS = 32
TREE_DEPTH = 2
LEARNING_RATE = 0.1

# Added to each leaf's Hessian sum to shrink the values of leaves with few samples towards zero.
_L2_PENALTY = 5.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges for each feature, and a log-odds lookup table for each feature or feature pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_cycles: int = 40,
        n_pairs: int = 8,
    ) -> "AdditiveModel":
        """Boost the main effects, then the pairwise interactions that best explain the residuals.

        With no training rows, the model always predicts 0.5.
        """
        n_positive = labels.sum()
        prior = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
        model = cls(prior, [_bin_edges(column) for column in features.T], {})
        bins = model.bins(features)
        columns = range(len(model.edges))
        model._boost([(column,) for column in columns], bins, labels, n_cycles)
        grad_hess = _gradient_and_hessian(model.log_odds(bins), labels)

        def score_interaction(pair: Term) -> float:
            gradient, curvature = model._histograms(
                pair, model._cells(pair, bins), grad_hess
            )
            return float((gradient * _fit_interaction_tree(gradient, curvature)).sum())

        pairs = sorted(combinations(columns, 2), key=score_interaction, reverse=True)[
            :n_pairs
        ]
        model._boost(pairs, bins, labels, n_cycles)
        return model

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of every row for each feature."""
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def log_odds(self, bins: list[np.ndarray]) -> np.ndarray:
        """Compute the log-odds for all rows as the intercept plus one lookup per table."""
        total = np.full(len(bins[0]), self.intercept)
        for term, table in self.tables.items():
            total += table[tuple(bins[column] for column in term)]
        return total

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        return sigmoid(self.log_odds(self.bins(features)))

    def _boost(
        self, terms: list[Term], bins: list, labels: np.ndarray, n_cycles: int
    ) -> None:
        log_odds = self.log_odds(bins)
        cells = {term: self._cells(term, bins) for term in terms}
        for term in terms * n_cycles:
            histograms = self._histograms(
                term, cells[term], _gradient_and_hessian(log_odds, labels)
            )
            fit_tree = _fit_interval_tree if len(term) == 1 else _fit_interaction_tree
            step = LEARNING_RATE * fit_tree(*histograms)
            self.tables[term] = self.tables.get(term, 0) + step
            log_odds += step.ravel()[cells[term]]

    def _shape(self, term: Term) -> list[int]:
        return [len(self.edges[column]) + 1 for column in term]

    def _cells(self, term: Term, bins: list[np.ndarray]) -> np.ndarray:
        return np.ravel_multi_index(
            [bins[column] for column in term], self._shape(term)
        )

    def _histograms(
        self, term: Term, cells: np.ndarray, grad_hess: tuple
    ) -> list[np.ndarray]:
        shape = self._shape(term)
        return [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in grad_hess
        ]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile edges for dense regions with equal-width edges for sparse tails."""
    if len(values) == 0:
        return np.empty(0)
    fractions = np.arange(1, N_BINS // 2) / (N_BINS // 2)
    low, high = np.quantile(values, [0.001, 0.999])
    return np.unique(
        np.concatenate([np.quantile(values, fractions), low + (high - low) * fractions])
    )


def _gradient_and_hessian(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probability = sigmoid(log_odds)
    return labels - probability, probability * (1 - probability)


def _fit_interval_tree(
    gradient: np.ndarray, curvature: np.ndarray, depth: int = TREE_DEPTH
) -> np.ndarray:
    """Fit a greedy regression tree on one feature's histogram and return the leaf value per bin."""
    if depth == 0 or len(gradient) == 1:
        return np.full(len(gradient), gradient.sum() / (curvature.sum() + _L2_PENALTY))
    grad_sums, hess_sums = (
        _split_sums(hist, axis=0)[:, :-1] for hist in (gradient, curvature)
    )
    split_index = (grad_sums**2 / (hess_sums + _L2_PENALTY)).sum(axis=0).argmax() + 1
    children = zip(
        np.split(gradient, [split_index]), np.split(curvature, [split_index])
    )
    return np.concatenate([_fit_interval_tree(*child, depth - 1) for child in children])


def _fit_interaction_tree(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return the leaf value per cell.

    The splits are chosen jointly because a pure interaction has no marginal effect on either axis.
    """
    grad_sums, hess_sums = (
        _split_sums(_split_sums(hist, -1), -2) for hist in (gradient, curvature)
    )
    leaves = grad_sums / (hess_sums + _L2_PENALTY)
    row, column = np.unravel_index(
        (grad_sums * leaves).sum(axis=(0, 1)).argmax(), gradient.shape
    )
    rows, columns = np.indices(gradient.shape)
    return leaves[(rows > row).astype(int), (columns > column).astype(int), row, column]


def _split_sums(histogram: np.ndarray, axis: int) -> np.ndarray:
    """Return the left and right sums for a split after each bin, stacked on a new first axis."""
    left_sums = histogram.cumsum(axis)
    return np.stack([left_sums, histogram.sum(axis, keepdims=True) - left_sums])
