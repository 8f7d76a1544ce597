"""Tests for source mixing: token targets, permutations, and mapping blocks back to documents."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from footfall.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    build_mixed_blocks,
    build_mixed_documents,
    permute_index,
    cyclic_weights,
    count_sampled_tokens,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_native_plan,
    make_edge_case_rows,
    frame,
    with_conflicting_columns,
    split_words,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 5)), min_size=1, max_size=6),
    st.sampled_from([0.5, 1.5, 3]),
)
def test_capped_targets_match_iterative_redistribution(sources, volume):
    sizes, weights = (dict(enumerate(column)) for column in zip(*sources))
    targets, excess = dict.fromkeys(sizes, 0), Fraction(volume) * sum(sizes.values())
    while excess and (
        uncapped := [source for source in sizes if targets[source] < 2 * sizes[source]]
    ):
        proposed = {
            src: targets[src] + excess * weights[src] / sum(map(weights.get, uncapped))
            for src in uncapped
        }
        targets |= {
            source: min(target, 2 * sizes[source])
            for source, target in proposed.items()
        }
        excess = sum(proposed[source] - targets[source] for source in uncapped)
    assert compute_capped_targets(sizes, weights, volume, 2) == targets


def test_permute_index_is_bijective_and_uncorrelated_across_keys(spark):
    df = (
        spark.range(500)
        .select("id", explode(lit([1, 2, 7, 500])).alias("size"))
        .filter("id < size")
    )
    shuffled = df.select(
        "size",
        "id",
        *(permute_index(col("id"), col("size"), lit(key)) for key in (0, 1)),
    )
    table = np.array(shuffled.collect())
    for size in (1, 2, 7, 500):
        assert sorted(table[table[:, 0] == size, 2]) == list(range(size))
    assert np.abs(np.corrcoef(table[table[:, 0] == 500, 1:].T) - np.eye(3)).max() < 0.15


def make_tagged_documents():
    """Build documents made of ``doc_id:position`` tokens, with about half of the documents in one source."""
    rng = random.Random(9)
    sources = ["hot"] * 5 + ["Zed", "é", "～", "😀", None]
    sizes = [rng.choice([0, 1, 5, 16, 40, 100]) for _ in range(300)]
    return [
        (
            doc,
            " ".join(f"{doc}:{position}" for position in range(size)),
            None,
            rng.choice(sources),
        )
        for doc, size in enumerate(sizes)
    ]


def build_mix_plan(docs):
    return mix_sources(
        with_conflicting_columns(docs),
        cyclic_weights(5, 2, 1),
        1.5,
        block_tokens=16,
        shard_blocks=50,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(frame(spark, make_tagged_documents()))


def test_sampled_tokens_match_targets_regardless_of_row_order_and_partitioning(
    spark, mix
):
    sizes = Counter()
    sampled = Counter()
    rows = count_sampled_tokens(mix).collect()
    for row in rows:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
    targets = compute_capped_targets(
        sizes, {"Zed": 5, "hot": 2, "é": 1, "～": 5, "😀": 2, None: 1}, 1.5, 2
    )
    assert sampled == {source: round(target) for source, target in targets.items()}
    expected = [
        (doc, len(split_words(text)), sizes[src], float(targets[src]))
        for doc, text, _, src in make_tagged_documents()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_same_rows(
        count_sampled_tokens(
            build_mix_plan(frame(spark, make_tagged_documents()[::-1], partitions=1))
        ),
        rows,
    )
    assert_native_plan(count_sampled_tokens(mix))


def test_blocks_contain_exactly_the_sampled_tokens(mix):
    blocks = sorted(build_mixed_blocks(mix).collect())
    assert [block[:2] for block in blocks] == [
        divmod(i, 50) for i in range(len(blocks))
    ]
    tokens = Counter(token for block in blocks for token in block.tokens)
    tokens_per_doc = Counter(int(token.split(":")[0]) for token in tokens.elements())
    assert tokens_per_doc == {
        row.doc_id: row.taken
        for row in count_sampled_tokens(mix).collect()
        if row.taken
    }
    assert (
        max(tokens.values()) == 2
        and sum(len(block.tokens) != 16 for block in blocks) <= 2 * 6
    )
    assert all(
        block.doc_ids
        == [*dict.fromkeys(int(token.split(":")[0]) for token in block.tokens)]
        for block in blocks
    )

    shards = defaultdict(list)
    for block in blocks:
        shards[block.source, block.epoch].append(block.shard)
    assert all(
        max(shards[source, 0]) <= min(shard_ids)
        for (source, epoch), shard_ids in shards.items()
        if epoch == 1
    )
    hot_counts = np.bincount(
        [block.shard for block in blocks if block.source == "hot"]
    )[:-1]
    assert (
        0.3 < hot_counts.var() / (hot_counts.mean() * (1 - hot_counts.mean() / 50)) < 2
    )


def test_documents_are_emitted_once_per_sampled_middle_token(mix):
    tokens = Counter(
        token for block in build_mixed_blocks(mix).collect() for token in block.tokens
    )
    expected = [
        (doc, text)
        for doc, text, *_ in make_tagged_documents()
        for _ in range(tokens[f"{doc}:{len(text.split()) // 2}"])
    ]
    assert build_mixed_documents(mix).dtypes == mix.docs.dtypes
    assert_same_rows(build_mixed_documents(mix).select("doc_id", "text"), expected)


def test_counts_edge_case_rows_and_excludes_unweighted_sources(spark):
    rows = make_edge_case_rows()
    mix = mix_sources(
        frame(spark, [*rows, (1, "not wanted", None, "other"), (2, "", None, "empty")]),
        {None: 1, "empty": 9},
        5,
    )
    expected = [(doc_id, 2 * len(split_words(text))) for doc_id, text in rows] + [
        (1, 0),
        (2, 0),
    ]
    assert_same_rows(count_sampled_tokens(mix).select("doc_id", "taken"), expected)
    assert_same_rows(
        build_mixed_documents(mix).select("doc_id", "text"),
        [row for row in rows * 2 if split_words(row[1])],
    )
