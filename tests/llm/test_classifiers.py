"""Tests for the toxicity and quality classifiers: component correctness and accuracy on held-out data."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from footfall.llm.batches import sum_over_partitions
from footfall.llm.calibration import fit_isotonic
from footfall.llm.corpus import read_documents, read_labels
from footfall.llm.quality_model import FourierMap, fit_quality_model
from footfall.llm.queries import quality_scores, toxicity_scores
from footfall.llm.toxicity import (
    DAMPING_CHARS,
    count_ngrams,
    fit_toxicity_model,
    log_count_ratios,
)
from footfall.operators.bounded import create_local_dataframe
from tests.llm.corpora import make_edge_case_rows, frame, with_conflicting_columns

FIT_FUNCTIONS = {"toxic": fit_toxicity_model, "quality": fit_quality_model}


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")


def test_ngrams_respect_word_and_document_boundaries_and_ignore_case_and_punctuation():
    texts = ["Aa, aab ÉCOLE!", "", "a", "école\naab aa."]
    doc_indices, buckets, values = count_ngrams(pa.array(texts), (3, 4))
    padded_words = [f" {word} " for word in ("aa", "aab", "école")]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (3, 4)
        for i in range(len(word) - n + 1)
    )
    damping = math.sqrt(1 + (len(texts[0]) + 1) / DAMPING_CHARS)
    assert sorted(values[doc_indices == 0]) == pytest.approx(
        sorted(math.log1p(count / damping) for count in counts.values())
    )
    assert buckets[doc_indices == 0].tolist() == buckets[doc_indices == 3].tolist()
    assert np.bincount(doc_indices)[1:3].tolist() == [0, 1]


def test_log_count_ratios_use_relative_frequencies_and_are_zero_for_unseen_features():
    ratios = log_count_ratios(np.array([[8000, 1000, 0], [100, 900, 0]]), smoothing=1)
    assert ratios == pytest.approx(
        [math.log(0.1 * 9 / 8), math.log(0.9 * 9), 0], abs=0.01
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierMap(rng.normal(size=(3, 20_000)) / 2)(points)[:, 1:]
    np.testing.assert_allclose(
        features @ features.T,
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8),
        atol=0.03,
    )


def test_isotonic_fit_matches_max_min_of_weighted_means():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 9, 30)
    positives = rng.binomial(counts, np.linspace(0, 1, 30))
    expected = [
        max(
            min(
                positives[low:high].sum() / counts[low:high].sum()
                for high in range(i + 1, 31)
            )
            for low in range(i + 1)
        )
        for i in range(30)
    ]
    order = rng.permutation(30)
    assert fit_isotonic(order, positives[order], counts[order])(
        np.arange(30)
    ) == pytest.approx(expected)


def test_sum_over_partitions_matches_local_sum(spark):
    def accumulate(acc, batch):
        np.add.at(
            acc, (batch["id"].to_numpy() % 2, batch["id"].to_numpy() * 7 % 30_000), 1
        )

    expected = np.zeros((2, 30_000), np.int64)
    accumulate(expected, pa.record_batch({"id": np.arange(50_000)}))
    assert (
        sum_over_partitions(
            spark.range(0, 50_000, 1, 5), accumulate, expected.shape, np.int64
        )
        == expected
    ).all()


@pytest.mark.parametrize(
    "query, label, recall",
    [(toxicity_scores, "toxic", 0.88), (quality_scores, "quality", 0.99)],
)
def test_held_out_recall_and_false_positive_rate_meet_targets(
    spark, data_root, query, label, recall
):
    data_dir = f"{data_root}/sf0.1"
    predictions = (
        query(spark, data_dir)
        .join(read_labels(spark, data_dir, label), "doc_id", "left")
        .toPandas()
    )
    assert len(predictions) == 10_000 and predictions.score.between(0, 1).all()
    positive_rates = predictions[predictions.held_out].groupby("label").predicted.mean()
    assert positive_rates[1] >= recall and positive_rates[0] <= 0.02


def test_duplicates_of_long_toxic_text_do_not_degrade_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, "toxic")
    labeled_docs = docs.select("doc_id", "text").join(labels, "doc_id")
    long_toxic_doc = labeled_docs.where("doc_id = 7517").first()
    assert long_toxic_doc.label == 1 and len(long_toxic_doc.text.split()) > 1900
    duplicates = spark.range(-100, 0, 1, 1).select(
        "id", lit(long_toxic_doc.text), lit(1)
    )
    train_docs = labeled_docs.where("doc_id % 5 != 0").union(duplicates)
    predicted = (fit_toxicity_model(train_docs, train_docs).score() >= 0.5).alias(
        "predicted"
    )
    positive_rates = (
        labeled_docs.where("doc_id % 5 = 0")
        .select("label", predicted)
        .toPandas()
        .groupby("label")
        .predicted.mean()
    )
    assert positive_rates[1] >= 0.88 and positive_rates[0] <= 0.02


def test_detects_toxic_passage_in_long_benign_text(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, "toxic")
    flagged = (
        fit_toxicity_model(docs, labels.where("doc_id % 5 != 0")).score() >= 0.5
    ).cast("int")
    held_out = (
        docs.where("doc_id % 5 = 0")
        .join(labels, "doc_id")
        .withColumn("flagged", flagged)
        .toPandas()
    )
    held_out = held_out[held_out.flagged == held_out.label].sort_values("doc_id")
    benign_text = "\n".join(held_out.text[held_out.label == 0])[:100_000]
    toxic_texts = held_out.text[held_out.label == 1][:30]
    texts = [
        f"{benign_text[:pos]}\n{text}\n{benign_text[pos:]}"
        for text, pos in zip(toxic_texts, [0, 50_250, 100_000] * 10)
    ]
    flags = dict(
        frame(spark, enumerate([benign_text, *texts]))
        .select("doc_id", flagged)
        .collect()
    )
    assert flags.pop(0) == 0 and sum(flags.values()) >= 28


@pytest.mark.parametrize(
    "query, label", [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, data_root, tmp_path, query, label
):
    data_dir = f"{data_root}/sf0.001"
    before = query(spark, data_dir).orderBy("doc_id").toPandas()
    is_held_out = col("doc_id").isin(*before.doc_id[before.held_out].tolist())
    flipped_label = (
        when(is_held_out, 1 - col("label")).otherwise(col("label")).alias(label)
    )
    read_labels(spark, data_dir, label).select("doc_id", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_documents(spark, data_dir).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    after = query(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    np.testing.assert_allclose(after.score, before.score, atol=1e-6)


@pytest.mark.parametrize("label", FIT_FUNCTIONS)
def test_scores_edge_case_rows_and_does_not_truncate_long_texts(
    spark, data_root, label
):
    data_dir = f"{data_root}/sf0.01"
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, label)
    labeled_rows = (
        docs.where("lang = 'en'").join(labels, "doc_id").orderBy("doc_id").collect()
    )
    flagged_label = int(label == "toxic")
    clean_texts, flagged_texts = (
        [row.text for row in labeled_rows if row.label == value]
        for value in (1 - flagged_label, flagged_label)
    )
    long_texts = [
        (-1, "\n".join(clean_texts[:8])),
        (-2, "\n".join(clean_texts[:8] + flagged_texts)),
    ]
    edge_case_docs = with_conflicting_columns(
        frame(spark, make_edge_case_rows() + long_texts)
    )
    edge_case_labels = make_labels_df(
        spark, [(None, 1), (9001, None), (9002, 0), (9004, 7), (9005, 0), (9005, 1)]
    )
    model = FIT_FUNCTIONS[label](
        with_conflicting_columns(docs).union(edge_case_docs),
        labels.union(edge_case_labels),
    )
    scored_rows = edge_case_docs.select("doc_id", model.score()).collect()
    assert len(scored_rows) == edge_case_docs.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert scores[9001] == scores[9002] < 0.5
    assert (round(scores[-1]), round(scores[-2])) == (1 - flagged_label, flagged_label)


@pytest.mark.parametrize(
    "label, given, expected",
    [("toxic", [], 0), ("toxic", [1], 1), ("quality", [], 1), ("quality", [0], 0)],
)
def test_score_is_constant_when_training_data_lacks_a_class(
    spark, label, given, expected
):
    docs = frame(spark, [(1, "some words"), (2, None)], partitions=1)
    model = FIT_FUNCTIONS[label](
        docs, make_labels_df(spark, [(1, value) for value in given])
    )
    assert [
        score for (score,) in docs.select(model.score()).collect()
    ] == pytest.approx([expected] * 2)
