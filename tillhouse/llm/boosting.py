"""Gradient-boosted decision trees for binary labels, fitted on a bounded sample and applied as one SQL expression.

See Friedman, "Greedy function approximation" (2001). Split finding uses histograms over quantile bins, and leaf
values are computed with a Newton step on the log loss.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

_BINS = 64
_LEAF_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.5


class Split(NamedTuple):
    """An internal tree node. Rows with ``feature <= limit`` go to ``low``, others to ``high``. Leaves are floats."""

    feature: str
    limit: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose outputs sum to the log odds of the positive class."""

    trees: Sequence[Split | float]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        feature_names: Sequence[str],
        *,
        trees: int,
        depth: int,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble on one row of ``features`` per label. With no training rows, it predicts 1/3."""
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls([prior])
        bin_edges = [_compute_bin_edges(column) for column in features.T]
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )
        log_odds = np.full(len(labels), prior)

        def build_tree(indices: np.ndarray, remaining_depth: int) -> Split | float:
            probabilities = 1 / (1 + np.exp(-log_odds[indices]))
            residuals = labels[indices] - probabilities
            hessians = probabilities * (1 - probabilities)
            if remaining_depth:
                gains = np.array(
                    [
                        _compute_split_gains(column[indices], residuals, hessians)
                        for column in bins
                    ]
                )
                best_feature, best_bin = np.unravel_index(gains.argmax(), gains.shape)
                if gains[best_feature, best_bin] > _MIN_SPLIT_GAIN:
                    is_left = bins[best_feature, indices] <= best_bin
                    children = build_tree(
                        indices[is_left], remaining_depth - 1
                    ), build_tree(indices[~is_left], remaining_depth - 1)
                    return Split(
                        feature_names[best_feature],
                        float(bin_edges[best_feature][best_bin]),
                        *children,
                    )
            leaf_value = float(
                learning_rate * residuals.sum() / (hessians.sum() + _LEAF_L2_PENALTY)
            )
            log_odds[indices] += leaf_value
            return leaf_value

        return cls(
            [prior, *(build_tree(np.arange(len(labels)), depth) for _ in range(trees))]
        )

    def probability(self) -> Column:
        """Return the positive-class probability expression. Input columns must match the feature names."""
        return expr(f"1 / (1 + exp(-({' + '.join(map(_tree_to_sql, self.trees))})))")


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, sampled at evenly spaced quantiles if there are too many."""
    distinct_values = np.unique(column)
    lower_indices = np.arange(len(distinct_values) - 1)
    if len(distinct_values) > _BINS:
        quantiles = np.quantile(column, np.arange(1, _BINS) / _BINS, method="lower")
        lower_indices = np.intersect1d(
            lower_indices, np.searchsorted(distinct_values, quantiles)
        )
    return (distinct_values[lower_indices] + distinct_values[lower_indices + 1]) / 2


def _compute_split_gains(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Compute the gain (loss reduction) from splitting after each bin."""
    cum_residual, cum_hessian = (
        np.cumsum(np.bincount(bins, weights, _BINS))
        for weights in (residuals, hessians)
    )
    scores = cum_residual**2 / (cum_hessian + _LEAF_L2_PENALTY) + (
        cum_residual[-1] - cum_residual
    ) ** 2 / (cum_hessian[-1] - cum_hessian + _LEAF_L2_PENALTY)
    return scores - scores[-1]


def _tree_to_sql(node: Split | float) -> str:
    if isinstance(node, Split):
        return f"IF(`{node.feature}` <= {node.limit!r}D, {_tree_to_sql(node.low)}, {_tree_to_sql(node.high)})"
    return f"{node!r}D"
