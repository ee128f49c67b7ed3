"""Gradient-boosted oblivious trees, fitted on aggregated feature rows and evaluated as a single SQL expression.

All nodes at one level of an oblivious tree use the same split, so the split outcomes form the bits of the leaf index
and each tree reduces to a lookup in a literal array.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Cells(NamedTuple):
    """Distinct rows of integer features with their positive and total example counts."""

    features: np.ndarray
    positives: np.ndarray
    totals: np.ndarray

    def where(self, mask: np.ndarray) -> "Cells":
        """Return the cells selected by ``mask``."""
        return Cells(*(values[mask] for values in self))


class ObliviousTree(NamedTuple):
    """A tree with one ``feature > threshold`` split per level. The first split sets the lowest bit of the leaf index."""

    questions: list[tuple[int, int]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        leaf_bits = [
            (features[:, feature] > threshold) << level
            for level, (feature, threshold) in enumerate(self.questions)
        ]
        return self.leaves[np.sum(leaf_bits, axis=0)]

    def sql(self, feature_names: Sequence[str]) -> str:
        """Build a SQL expression equivalent to ``predict`` over the given feature columns."""
        splits = enumerate(self.questions)
        leaf_index = " + ".join(
            f"IF({feature_names[feature]} > {threshold}, {1 << level}, 0)"
            for level, (feature, threshold) in splits
        )
        return f"array({', '.join(f'{value!r}D' for value in self.leaves.tolist())})[{leaf_index}]"


def fit_trees(
    cells: Cells, n_trees: int, depth: int, learning_rate: float
) -> list[ObliviousTree]:
    """Fit trees by Newton boosting on the logistic loss. Their predictions sum to log odds."""
    features = cells.features
    candidate_splits = [
        (feature, int(threshold))
        for feature, column in enumerate(features.T)
        for threshold in np.unique(column)
    ]
    split_masks = np.column_stack(
        [features[:, feature] > threshold for feature, threshold in candidate_splits]
    ).astype(np.float32)
    trees, margins = [], np.zeros(len(features))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        grad_stats = np.stack(
            [cells.positives - cells.totals * probs, cells.totals * probs * (1 - probs)]
        )
        splits, leaf_indices = [], np.zeros(len(features), np.int64)
        for level in range(depth):
            leaf_stats = (
                grad_stats[:, None] * (leaf_indices == np.arange(1 << level)[:, None])
            ).astype(np.float32)
            right = leaf_stats @ split_masks
            left = leaf_stats.sum(axis=2, keepdims=True) - right
            best_split = int(
                np.argmax(
                    sum(
                        (side[0] ** 2 / (side[1] + _L2_PENALTY)).sum(axis=0)
                        for side in (right, left)
                    )
                )
            )
            splits.append(candidate_splits[best_split])
            leaf_indices += split_masks[:, best_split].astype(np.int64) << level
        residuals, hessians = (
            np.bincount(leaf_indices, stat, 1 << depth) for stat in grad_stats
        )
        trees.append(
            ObliviousTree(splits, learning_rate * residuals / (hessians + _L2_PENALTY))
        )
        margins += trees[-1].leaves[leaf_indices]
    return trees


def fit_calibration(margins: np.ndarray, cells: Cells) -> tuple[float, float]:
    """Fit Platt scaling on held-out cells, returning the slope and intercept that map margins to calibrated log odds."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior_coefs = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(inputs @ coefs)
        neg_gradient = inputs.T @ (
            cells.positives - cells.totals * probs
        ) - _L2_PENALTY * (coefs - prior_coefs)
        hessian = (
            inputs.T * cells.totals * probs * (1 - probs)
        ) @ inputs + _L2_PENALTY * np.eye(2)
        coefs += np.linalg.solve(hessian, neg_gradient)
    return float(coefs[0]), float(coefs[1])
