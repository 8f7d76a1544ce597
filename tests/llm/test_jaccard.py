"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import pytest

from footfall.llm.jaccard import drop_similar_documents, cluster_similar_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    MAX_INT64,
    make_edge_case_rows,
    apply_random_edits,
    frame,
    generate_text,
    rank,
    with_conflicting_columns,
    split_words,
)


def brute_force_clusters(rows, shingle_words, threshold):
    shingle_sets = []
    for _, text in rows:
        words = split_words(
            (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_words])
                for start in range(max(len(words) - shingle_words + 1, bool(words)))
            }
        )

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and overlap >= threshold * (len(left) + len(right) - overlap)

    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if left is not right and is_similar(left, right)
        ]
        for left in shingle_sets
    ]
    labels, prev_labels = [rank(doc_id) for doc_id, _ in rows], None
    while labels != prev_labels:
        prev_labels, labels = labels, [
            min([label, *(labels[j] for j in neighbors)])
            for label, neighbors in zip(labels, adjacency)
        ]
    for (doc_id, _), shingles, label, neighbors in zip(
        rows, shingle_sets, labels, adjacency
    ):
        yield doc_id, len(shingles), None if label == MAX_INT64 else label, len(
            neighbors
        )


def make_near_duplicate_clusters():
    """Generate near-duplicates around the thresholds, a third in one cluster, plus a chain with dissimilar endpoints."""
    rng = random.Random(4)
    base_texts = [generate_text(rng, rng.randrange(1, 250)) for _ in range(25)]
    texts = [
        apply_random_edits(rng, rng.choice(base_texts), rng.randrange(6))
        for _ in range(130)
    ]
    large_cluster_text = generate_text(rng, 150)
    texts += [
        apply_random_edits(rng, large_cluster_text, rng.randrange(5))
        for _ in range(120)
    ]
    texts += [
        " ".join(large_cluster_text.split()[:length]) for length in range(115, 150, 3)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 14))) for _ in range(40)]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 8)]
    texts += ["Über ALLES hier", "Über alles HIER", "über alles hier"]
    rng.shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows()


@pytest.mark.parametrize(
    "width, threshold, block_shingles",
    [(3, "9/10", 2**18), (5, "4/5", 2000), (1, "1/2", 3000)],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, block_shingles
):
    rows = make_near_duplicate_clusters()
    threshold = Fraction(threshold)
    result = cluster_similar_documents(
        with_conflicting_columns(frame(spark, rows)),
        width,
        float(threshold),
        block_shingles,
    )
    assert_same_rows(
        result.select("doc_id", "n_shingles", "component_id", "n_links"),
        brute_force_clusters(rows, width, threshold),
    )


def test_threshold_is_inclusive_and_dedup_keeps_one_row_with_lowest_id(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [
        (7, " ".join(words)),
        (3, " ".join(words[:80])),
        (3, " ".join(words[:80])),
        (1, " ".join(words[21:])),
    ]
    docs = with_conflicting_columns(
        frame(
            spark,
            [*rows, (8, None), (9, " "), (None, "alone"), (None, " ".join(words))],
        )
    )
    deduplicated_docs = drop_similar_documents(docs, shingle_words=1, threshold=0.8)
    assert deduplicated_docs.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_docs.select("doc_id"), [(1,), (3,), (8,), (9,), (None,)]
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_similar_documents(frame(spark, []), threshold=0)
