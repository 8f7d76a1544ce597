"""Tests for finding connected components of large near-duplicate clusters without comparing all pairs."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from footfall.llm import jaccard
from tests.compare import assert_same_rows
from tests.llm.corpora import apply_random_edits, frame, generate_text


def reference_components(texts):
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    labels = list(range(len(shingle_sets)))
    for i, shingles in enumerate(shingle_sets):
        labels_to_merge = {
            labels[j]
            for j in range(i + 1)
            if 5 * len(shingles & shingle_sets[j])
            >= 4 * len(shingles | shingle_sets[j])
        }
        labels = [
            min(labels_to_merge) if label in labels_to_merge else label
            for label in labels
        ]
    return list(enumerate(labels))


@pytest.fixture
def seats(monkeypatch):
    """Record the number of document-to-tile assignments in each pass."""
    assignment_counts = []
    original_tiles = jaccard._tiles

    def tiles_spy(members, block_shingles):
        tiles = original_tiles(members, block_shingles)
        assignment_counts.append(tiles.agg(F.sum(size("seats"))).first()[0] or 0)
        return tiles

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    return assignment_counts


def test_large_cluster_needs_few_tile_assignments_per_document(spark, seats):
    rng = random.Random(1)
    base_text = generate_text(rng, 120)
    docs = frame(
        spark,
        [(doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(900)],
    )
    clusters = jaccard.cluster_similar_documents(
        docs, block_shingles=1200, count_links=False
    )
    assert_same_rows(
        clusters.select("doc_id", "component_id"),
        [(doc_id, 0) for doc_id in range(900)],
    )
    assert "n_links" not in clusters.columns
    assert len(seats) == 2 and sum(seats) < 8 * 900


def test_outliers_and_chains_near_large_cluster_match_reference_components(
    spark, seats
):
    rng = random.Random(2)
    base_text = generate_text(rng, 120)
    texts = [
        apply_random_edits(rng, base_text, rng.choice([1, 1, 1, 2, 3, 4]))
        for _ in range(500)
    ]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts[-60:]), rng.randrange(4)))
    rng.shuffle(texts)
    expected = reference_components(texts)
    clusters = jaccard.cluster_similar_documents(
        frame(spark, enumerate(texts)), block_shingles=600, count_links=False
    )
    assert_same_rows(clusters.select("doc_id", "component_id"), expected)
    assert len(seats) == 2 and 20 < len({label for _, label in expected}) < 300
