"""A quality classifier: kernel ridge regression over document statistics, with isotonic calibration.

Random Fourier features approximate the Gaussian kernel (Rahimi and Recht, 2007), so fitting takes a
single pass over any number of labelled rows: the normal equations are summed across partitions and one
small linear system is solved. The equations are accumulated per fold, which gives every training row an
out-of-fold score. The calibration is fitted on those scores.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from footfall.llm.batches import apply_to_texts, sum_over_partitions
from footfall.llm.calibration import Calibration, fit_isotonic
from footfall.llm.corpus import join_labels
from footfall.llm.measurements import measure
from footfall.storage import materialize

# (numerator, denominator) measurement pairs. In the feature vector they follow word count and mean word length.
RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_unprintable", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_letter_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("top_word_count", "n_words"),
    ("n_stutters", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_closed_lines", "n_lines"),
    ("n_bullet_lines", "n_lines"),
    ("n_lines", "n_words"),
)
N_STATISTICS = 2 + len(RATIO_FEATURES)

# Floor the scale to avoid amplifying low-variance features; otherwise one digit could make a text an outlier.
MIN_FEATURE_SCALE = 0.1
FOLDS = 4
SCORE_STEPS = 1000


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose dot products approximate a Gaussian kernel, with a leading 1 for the intercept."""

    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        fourier_features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([np.ones((len(fourier_features), 1)), fourier_features])


@dataclass(frozen=True)
class QualityModel:
    features: FourierMap
    weights: np.ndarray
    calibration: Calibration

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is of good quality. Null text is scored as empty."""

        def predict_probabilities(texts: pa.Array) -> np.ndarray:
            return self.calibration(
                self.features(compute_document_statistics(texts)) @ self.weights
            )

        return apply_to_texts(predict_probabilities, "double", text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_waves: int = 128,
    bandwidth: float = 5.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on all documents that have a ``label`` in ``labels``: 1 for good, 0 for bad.

    ``bandwidth`` is the kernel bandwidth, in standard deviations of the statistics. Rows with a null id or
    label are excluded, duplicate rows all count, and other columns are ignored.
    With only one class, every text gets that label; with no labelled rows, every text scores 1.
    """
    examples = materialize(_build_training_examples(docs, labels), "quality-examples")
    statistic_cols = [col("statistics")[index] for index in range(N_STATISTICS)]
    n_examples, stddevs = examples.agg(
        count("*"), array(*map(stddev_pop, statistic_cols))
    ).first()
    scales = bandwidth * np.array(
        [max(stddev or 0, MIN_FEATURE_SCALE) for stddev in stddevs]
    )
    feature_map = FourierMap(
        np.random.default_rng(seed).normal(size=(N_STATISTICS, n_waves))
        / scales[:, None]
    )
    n_features = 1 + 2 * n_waves
    if not n_examples:
        return QualityModel(
            feature_map, np.zeros(n_features), Calibration(np.zeros(1), np.ones(1))
        )

    def accumulate_normal_equations(
        equations: np.ndarray, batch: pa.RecordBatch
    ) -> None:
        rows = np.column_stack(
            [feature_map(_as_matrix(batch["statistics"])), batch["label"].to_numpy()]
        )
        for fold in range(FOLDS):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            equations[fold] += fold_rows[:, :-1].T @ fold_rows

    equations_by_fold = sum_over_partitions(
        examples,
        accumulate_normal_equations,
        (FOLDS, n_features, n_features + 1),
        np.float64,
    )
    total_equations = equations_by_fold.sum(axis=0)
    out_of_fold_weights = np.stack(
        [
            _solve_ridge(total_equations - fold_equations, ridge)
            for fold_equations in equations_by_fold
        ]
    )
    return QualityModel(
        feature_map,
        _solve_ridge(total_equations, ridge),
        _calibrate(examples, feature_map, out_of_fold_weights),
    )


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and ``N_STATISTICS`` columns."""
    counts = measure(texts)
    length_features = [
        np.log1p(counts["n_words"]),
        np.log1p(counts["word_chars"] / np.maximum(counts["n_words"], 1)),
    ]
    return np.column_stack(
        length_features
        + [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in RATIO_FEATURES
        ]
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``statistics``, ``label`` and ``fold`` for each labelled document. Identical texts share a fold."""

    def compute_statistics_array(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            compute_document_statistics(texts).ravel(), N_STATISTICS
        )

    return join_labels(docs, labels).select(
        apply_to_texts(compute_statistics_array, "array<double>", "text").alias(
            "statistics"
        ),
        "label",
        pmod(xxhash64("text"), lit(FOLDS)).alias("fold"),
    )


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, N_STATISTICS)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    """Solve the normal equations ``[X'X | X'y]`` for the ridge weights. The intercept has a negligible penalty."""
    penalties = np.full(len(equations), ridge)
    penalties[0] = 1e-6
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _calibrate(
    examples: DataFrame, feature_map: FourierMap, out_of_fold_weights: np.ndarray
) -> Calibration:
    """Fit an isotonic calibration on all out-of-fold scores, binned on a fixed grid from -1 to 2."""

    @arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (
            feature_map(_as_matrix(statistics)) * out_of_fold_weights[folds.to_numpy()]
        ).sum(axis=1)
        return pa.array(np.round(np.clip(scores, -1, 2) * SCORE_STEPS) / SCORE_STEPS)

    scored = examples.select(
        score_out_of_fold("statistics", "fold").alias("score"), "label"
    )
    return fit_isotonic(
        *np.array(scored.groupBy("score").agg(F.sum("label"), count("*")).collect()).T
    )
