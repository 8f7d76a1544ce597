"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and bigrams" (2012). N-grams span at most one word and its
surrounding spaces, so they capture the inflections and misspellings of a stem. Only n-grams that are more
common in toxic texts are selected as features, so that friendly words cannot offset an insult. Both the
counts and the regression use all labelled rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StructType

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from footfall.llm.batches import (
    Columns,
    apply_to_texts,
    iter_chunk_slices,
    map_texts,
    sum_over_partitions,
    sanitize_text,
)
from footfall.llm.corpus import join_labels
from footfall.llm.texts import to_code_points, normalize_texts
from footfall.storage import materialize

BUCKET_BITS = 21

# Length normalization: divide counts by sqrt(1 + length / DAMPING_CHARS), since long texts have more chance matches.
DAMPING_CHARS = 1000

# Sliding window stride in characters. Each window is two strides long, about the length of a training text.
WINDOW_STRIDE = 500


class Ngrams(NamedTuple):
    """Sorted, distinct (text index, hash bucket) pairs with their length-normalized, log-scaled counts."""

    owners: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``weights`` holds each hash bucket's log-count ratio times its coefficient, or 0 if unused."""

    orders: tuple[int, ...]
    weights: Broadcast
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return a toxicity score from 0 to 1: the maximum over the full text and overlapping windows that cover it.

        Windows keep a long text from diluting a toxic passage. Null or empty texts score as having no selected n-grams.
        """

        def compute_margins(
            segment_ids: np.ndarray, buckets: np.ndarray, lengths: np.ndarray
        ) -> np.ndarray:
            segment_ids, buckets, values = _aggregate_ngram_counts(
                segment_ids, buckets, lengths
            )
            return self.intercept + np.bincount(
                segment_ids, self.weights.value[buckets] * values, len(lengths)
            )

        def predict_probabilities(texts: pa.Array) -> np.ndarray:
            starts, buckets, offsets = _locate_ngrams(
                texts, self.orders, self.weights.value
            )
            text_ids = offsets_to_segment_ids(offsets)[starts]
            lengths = np.diff(offsets)
            text_margins = compute_margins(text_ids, buckets, lengths)

            n_windows = np.maximum((lengths - 1) // WINDOW_STRIDE, 1)
            first_windows = lengths_to_offsets(n_windows)[:-1]
            stride_idx = (starts - offsets[text_ids]) // WINDOW_STRIDE
            windows = first_windows[text_ids] + stride_idx
            in_curr = stride_idx < n_windows[text_ids]
            in_prev = stride_idx > 0
            sizes = np.minimum(
                np.repeat(lengths, n_windows)
                - WINDOW_STRIDE * concat_ranges(0, n_windows),
                2 * WINDOW_STRIDE,
            )
            window_margins = compute_margins(
                np.r_[windows[in_curr], windows[in_prev] - 1],
                np.r_[buckets[in_curr], buckets[in_prev]],
                sizes,
            )
            return (
                1
                + np.tanh(
                    np.maximum(
                        text_margins, np.maximum.reduceat(window_margins, first_windows)
                    )
                    / 2
                )
            ) / 2

        return apply_to_texts(predict_probabilities, "double", text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    orders: Sequence[int] = (4, 5, 6, 7, 8),
    smoothing: float = 1.0,
    min_ratio: float = 2.0,
    min_evidence: float = 6.63,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Fit the model on all documents that have a ``label`` in ``labels``: 1 for toxic, 0 for non-toxic.

    ``orders`` are the n-gram lengths. An n-gram is selected if it is ``min_ratio`` times as common in toxic
    texts and the G statistic of its counts is at least ``min_evidence``, by default the 1% significance level.
    The number of features is not capped, so n-grams from a heavily duplicated text cannot displace others.
    ``penalty`` is the L2 regularization strength relative to the summed log loss. Class weights are
    balanced, so a score of 0.5 means equal evidence for both classes.

    Rows with a null id or label are excluded from training, null texts are treated as empty, rows are not
    deduplicated, and other columns are ignored. If no n-gram is selected, every text is scored with the
    fraction of toxic rows, or 0 if there are no labelled rows.
    """
    orders, broadcast = tuple(orders), docs.sparkSession.sparkContext.broadcast
    labelled = materialize(
        join_labels(docs, labels).withColumn("text", sanitize_text()),
        "toxicity-examples",
    )
    n_rows, n_toxic = labelled.agg(count("*"), count_if(col("label") == 1)).first()

    def add_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in iter_chunk_slices(batch["text"]):
            text_ids, buckets, _ = count_ngrams(batch["text"][chunk], orders)
            np.add.at(
                counts.reshape(-1),
                (batch["label"][chunk].to_numpy()[text_ids] << BUCKET_BITS) + buckets,
                1,
            )

    ratios = np.zeros(2**BUCKET_BITS, np.float32)
    if 0 < n_toxic < n_rows:
        counts = sum_over_partitions(
            labelled, add_counts, (2, 2**BUCKET_BITS), np.int64
        )
        all_ratios = log_count_ratios(counts, smoothing)
        candidates = np.flatnonzero(all_ratios > max(np.log(min_ratio), 0))
        g_stats = _g_statistic(
            counts[:, candidates], np.array([n_rows - n_toxic, n_toxic])
        )
        selected_buckets = candidates[g_stats >= min_evidence]
        ratios[selected_buckets] = all_ratios[selected_buckets]
    if not ratios.any():
        prior = np.clip(n_toxic / max(n_rows, 1), 1e-18, 1 - 1e-16)
        return ToxicityModel(
            orders, broadcast(ratios), float(np.log(prior / (1 - prior)))
        )

    features = materialize(
        _build_scaled_features(labelled, orders, broadcast(ratios)), "toxicity-features"
    )
    class_weight = when(col("label") == 1, n_rows / n_toxic).otherwise(
        n_rows / (n_rows - n_toxic)
    )
    estimator = LogisticRegression(
        regParam=penalty / n_rows, standardization=False, weightCol="balance", tol=1e-4
    )
    model = estimator.fit(features.withColumn("balance", class_weight))
    weights = ratios.copy()
    weights[ratios > 0] *= model.coefficients.toArray()
    return ToxicityModel(orders, broadcast(weights), model.intercept)


def count_ngrams(
    texts: pa.Array, orders: Sequence[int], bucket_filter: np.ndarray | None = None
) -> Ngrams:
    """Count hashed n-grams of the given ``orders`` (2 or more), optionally only where ``bucket_filter`` is nonzero.

    Case is ignored, and punctuation and text boundaries are treated as spaces.
    """
    starts, buckets, offsets = _locate_ngrams(texts, orders, bucket_filter)
    return _aggregate_ngram_counts(
        offsets_to_segment_ids(offsets)[starts], buckets, np.diff(offsets)
    )


def _locate_ngrams(
    texts: pa.Array, orders: Sequence[int], bucket_filter: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return each n-gram occurrence's start and hash bucket, plus the text offsets. Positions are in characters."""
    code_points, offsets = to_code_points(normalize_texts(texts))
    code_points = np.maximum(np.concatenate([[32], code_points]), 32).astype(np.uint64)
    in_word = code_points != 32
    bucket_mask = None if bucket_filter is None else bucket_filter != 0
    hashes = code_points * GOLDEN_GAMMA
    no_inner_space = np.ones(len(code_points), bool)
    matches = []
    for order in range(2, max(orders) + 1):
        hashes = (hashes[:-1] + code_points[order - 1 :]) * GOLDEN_GAMMA
        no_inner_space = no_inner_space[:-1] & (order == 2 or in_word[order - 2 : -1])
        if order in orders:
            buckets = (hashes >> (64 - BUCKET_BITS)).view(np.int64)
            starts = np.flatnonzero(
                no_inner_space
                if bucket_mask is None
                else no_inner_space & bucket_mask.take(buckets)
            )
            matches.append(np.stack([starts, buckets[starts]]))
    return *np.concatenate(matches, axis=1), offsets


def _aggregate_ngram_counts(
    segment_ids: np.ndarray, buckets: np.ndarray, lengths: np.ndarray
) -> Ngrams:
    """Count occurrences per segment (text or window) and bucket, then normalize by ``lengths`` and log-scale."""
    pairs = np.sort(segment_ids << BUCKET_BITS | buckets)
    run_offsets = find_run_offsets(pairs)
    segment_ids = pairs[run_offsets[:-1]] >> BUCKET_BITS
    buckets = pairs[run_offsets[:-1]] & (2**BUCKET_BITS - 1)
    return Ngrams(
        segment_ids,
        buckets,
        np.log1p(
            np.diff(run_offsets) / np.sqrt(1 + lengths / DAMPING_CHARS)[segment_ids]
        ),
    )


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute each bucket's log-count ratio of label 1 to label 0 from per-label document frequencies.

    Smoothing is proportional to class size, so an unseen bucket has a log ratio of 0.
    """
    non_toxic, toxic = (
        np.log(freqs * ((counts.sum() + 2) / (freqs.sum() + 1)) + 2 * smoothing)
        for freqs in counts
    )
    return toxic - non_toxic


def _g_statistic(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute each bucket's G statistic from the contingency table of documents by label and bucket presence."""
    g_stats = np.zeros(counts.shape[1])
    for observed in (counts, class_sizes[:, None] - counts):
        expected = np.outer(
            class_sizes / class_sizes.sum(), np.maximum(observed.sum(axis=0), 1)
        )
        g_stats += 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
    return g_stats


def _build_scaled_features(
    labelled: DataFrame, orders: Sequence[int], ratios: Broadcast
) -> DataFrame:
    """Return ``label`` and ``features``, a sparse vector over the selected buckets scaled by their log-count ratios."""
    selected_buckets = np.flatnonzero(ratios.value).astype(np.int32)

    def vectorize_batch(batch: pa.RecordBatch) -> Columns:
        text_ids, buckets, values = count_ngrams(batch["text"], orders, ratios.value)
        offsets = np.searchsorted(text_ids, np.arange(len(batch) + 1))
        sparse = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), len(selected_buckets)),
            "indices": pa.ListArray.from_arrays(
                offsets, np.searchsorted(selected_buckets, buckets)
            ),
            "values": pa.ListArray.from_arrays(offsets, ratios.value[buckets] * values),
        }
        return {
            "label": batch["label"],
            "features": pa.StructArray.from_arrays(sparse.values(), list(sparse)),
        }

    return map_texts(
        labelled,
        vectorize_batch,
        StructType().add("label", "double").add("features", VectorUDT()),
    )
