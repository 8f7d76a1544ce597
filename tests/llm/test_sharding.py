"""Tests for k-d tree sharding: exact median splits, balance under skew, and output files."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from footfall.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_native_plan,
    make_edge_case_rows,
    frame,
    with_conflicting_columns,
)


def size(text):
    return len((text or "").encode()) + 8


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    assert_same_rows(
        [(row.shard, row.slot) for row in rows],
        [(shard, slot) for shard in counts for slot in range(counts[shard])],
    )


def recursive_split(points, first_shard, n_shards):
    """Map each ``(doc_id, bytes, x, y)`` point's ID to its shard. Assumes x and y span the same range."""
    if n_shards == 1:
        return {point[0]: first_shard for point in points}
    axis = max(
        (2, 3),
        key=lambda dim: max(point[dim] for point in points)
        - min(point[dim] for point in points),
    )
    points, n_left = sorted(points, key=lambda point: point[axis]), n_shards // 2
    target_bytes = sum(point[1] for point in points) * n_left // n_shards
    split = min(
        range(len(points) + 1),
        key=lambda i: (abs(sum(point[1] for point in points[:i]) - target_bytes), -i),
    )
    return recursive_split(points[:split], first_shard, n_left) | recursive_split(
        points[split:], first_shard + n_left, n_shards - n_left
    )


def test_sharding_by_target_bytes_matches_recursive_split(spark, tmp_path):
    rng = random.Random(10)
    rows = [(doc_id, f"{doc_id} " + "é" * rng.randrange(60)) for doc_id in range(5000)]
    docs = frame(spark, rows).withColumns(
        {"x": col("doc_id"), "y": col("doc_id") * 1237 % 5000}
    )
    target_bytes = sum(size(text) for _, text in rows) // 5 - 100
    sharded = assign_shards(docs, target_bytes, dimensions=["x", "y"])
    expected = recursive_split(
        [(doc_id, size(text), doc_id, doc_id * 1237 % 5000) for doc_id, text in rows],
        0,
        6,
    )
    assert_native_plan(sharded)

    write_shards(sharded, f"{tmp_path}/shards")
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(
        stored.select("doc_id", "text", "shard"),
        [(*row, expected[row[0]]) for row in rows],
    )
    assert_contiguous_slots(stored.collect())


def test_splits_skewed_text_across_shards_and_colocates_small_groups(spark):
    rng = random.Random(11)
    texts = ["the same text " * 4] * 1000 + [
        f"{rng.randrange(900)} other".ljust(56) for _ in range(2000)
    ]
    rows = [
        (doc_id, text, "en", rng.choice(["hot", "hot", "a", None]))
        for doc_id, text in enumerate(texts)
    ]
    result = assign_shards(frame(spark, rows), shards=24).collect()
    rows_per_shard = Counter(row.shard for row in result)
    shards_by_text = defaultdict(set)
    for row in result:
        shards_by_text[row.text].add(row.shard)
    assert (
        sorted(rows_per_shard) == list(range(24))
        and max(rows_per_shard.values()) - min(rows_per_shard.values()) <= 10
    )
    assert [text for text in shards_by_text if len(shards_by_text[text]) > 1] == texts[
        :1
    ]
    assert_contiguous_slots(result)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = with_conflicting_columns(frame(spark, make_edge_case_rows())).withColumn(
        "odd.`name", lit(float("nan"))
    )
    result = assign_shards(
        docs, shards=3, dimensions=["source", "n_chars", "`odd.``name`"]
    )
    rows = result.collect()
    assert result.columns == [*docs.drop("shard", "slot").columns, "shard", "slot"]
    assert_same_rows(
        [row[:-3] for row in rows],
        [row[:-1] for row in docs.drop("shard", "slot").collect()],
    )
    assert {row.shard for row in rows} <= {0, 1, 2}
    assert_contiguous_slots(rows)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="0 shards"):
        assign_shards(frame(spark, []), shards=0)
