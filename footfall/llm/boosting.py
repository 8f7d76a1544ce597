"""Gradient-boosted trees for small training sets, in a form that tasks can evaluate with array operations.

Trees are oblivious: all nodes of a level ask the same question, so a leaf's number is the answers as bits.
"""

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Level d of tree t asks whether feature ``features[t, d]`` exceeds ``thresholds[t, d]``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of label 1 for each row of features."""
        margins = np.zeros(len(rows))
        bits = 1 << np.arange(self.features.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            margins += leaves[(rows[:, features] > thresholds) @ bits]
        return margins


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 6,
    rate: float = 0.3,
    penalty: float = 1.0,
) -> BoostedTrees:
    """Fit by Newton steps on the log loss. Splits are sought between the quantiles of each feature."""
    edges = np.quantile(rows, np.linspace(0, 1, BINS), axis=0, method="lower").T
    bins = np.column_stack(
        [
            np.searchsorted(own, column)
            for own, column in zip(edges, rows.T, strict=True)
        ]
    )
    cells = bins + BINS * np.arange(len(edges))
    trees = BoostedTrees(
        np.zeros((n_trees, depth), int),
        np.zeros((n_trees, depth)),
        np.zeros((n_trees, 2**depth)),
    )

    margins = np.zeros(len(rows))
    for tree in range(n_trees):
        predicted = (1 + np.tanh(margins / 2)) / 2
        derivatives, leaf = (labels - predicted, predicted * (1 - predicted)), np.zeros(
            len(rows), int
        )
        for level in range(depth):
            places, size = (
                cells + leaf[:, None] * edges.size
            ).ravel(), edges.size << level
            sums = [
                np.bincount(places, np.repeat(values, len(edges)), size)
                for values in derivatives
            ]
            left = np.reshape(sums, (2, -1, *edges.shape)).cumsum(axis=-1)
            gains = sum(
                slope**2 / (curve + penalty)
                for slope, curve in (left, left[..., -1:] - left)
            ).sum(axis=0)
            feature, cut = np.unravel_index(gains.argmax(), gains.shape)
            trees.features[tree, level], trees.thresholds[tree, level] = (
                feature,
                edges[feature, cut],
            )
            leaf += (bins[:, feature] > cut) * (1 << level)
        slope, curve = (np.bincount(leaf, values, 2**depth) for values in derivatives)
        trees.leaves[tree] = rate * slope / (curve + penalty)
        margins += trees.leaves[tree][leaf]
    return trees
