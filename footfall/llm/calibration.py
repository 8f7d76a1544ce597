"""Isotonic regression for calibrating model scores into probabilities."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear curve through the points ``(scores, rates)``, clamped at both ends."""

    scores: np.ndarray
    rates: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.rates)


def fit_isotonic(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> Calibration:
    """Fit a non-decreasing curve to the rates ``positives / counts`` with the pool adjacent violators algorithm.

    The curve is constant within each pool and linear between pools. Requires at least one score.
    """
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    pools = []
    for score, n_pos, count in zip(
        unique_scores,
        np.bincount(inverse, positives),
        np.bincount(inverse, counts),
        strict=True,
    ):
        min_score = score
        while pools and pools[-1][2] * count >= n_pos * pools[-1][3]:
            min_score, _, pooled_n_pos, pooled_count = pools.pop()
            n_pos = n_pos + pooled_n_pos
            count = count + pooled_count
        pools.append((min_score, score, n_pos, count))
    min_scores, max_scores, n_pos, counts = np.array(pools).T
    return Calibration(
        np.stack([min_scores, max_scores], axis=1).ravel(), np.repeat(n_pos / counts, 2)
    )
