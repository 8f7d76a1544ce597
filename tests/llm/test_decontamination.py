"""Tests for benchmark decontamination, with SimHash fingerprints and the Hamming index checked by brute force."""

import random

import numpy as np
import pytest

from footfall.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from footfall.llm.simhash import HammingIndex, window_fingerprints
from footfall.operators.bounded import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    apply_random_edits,
    frame,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_dataframe(spark, items, "item_id bigint, text string").coalesce(1)
    )


@pytest.mark.parametrize("length", [1, 14, 127, 300])
def test_fingerprint_is_bitwise_majority_of_selected_hashes(length):
    hashes = np.random.default_rng(0).integers(0, 2**64, 4500, np.uint64) | np.uint64(
        0xFF00
    )
    mask = np.arange(4500) % 500 < 400
    bit_positions = np.arange(64, dtype=np.uint64)
    votes = np.where(hashes[:, None] >> bit_positions & 1, 1, -1) * mask[:, None]
    majority_bits = (
        np.lib.stride_tricks.sliding_window_view(votes, length, axis=0).sum(axis=2) > 0
    )
    assert (
        window_fingerprints(hashes, mask, [3, length])[length].tolist()
        == (majority_bits << bit_positions).sum(axis=1).tolist()
    )


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: rng.integers(radius + 3)])
        for _ in range(4000)
    ]
    queries = rng.choice(fingerprints, len(flip_masks)) ^ np.array(
        flip_masks, np.uint64
    )
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


def best_similarity(text, item):
    def get_shingles(words):
        return set(zip(*(words[offset:] for offset in range(5))))

    words, item = text.split(), item.split()
    item_shingles = get_shingles(item)
    return max(
        len(get_shingles(words[start : start + len(item)]) & item_shingles)
        for start in range(len(words))
    ) / len(item_shingles)


def test_injected_item_matches_agree_with_brute_force_window_scan(spark):
    rng = random.Random(7)
    items = [generate_text(rng, length) for length in [*range(5, 75), 130, 300]]
    injections = [
        (item_id, n_edits)
        for item_id in range(len(items))
        for n_edits in (0, 1, 1, 2, 6)
    ]
    texts = [
        f" {apply_random_edits(rng, items[item_id], n_edits)} ".join(
            generate_text(rng, rng.randrange(30)) for _ in range(2)
        )
        for item_id, n_edits in injections
    ]
    matches = benchmark_matches(
        frame(spark, enumerate(texts)),
        benchmark(spark, enumerate(items)),
        block_bytes=20_000,
    )
    matched_pairs = {(row.doc_id, row.item_id) for row in matches.collect()}
    similar_pairs = {
        (doc_id, item_id)
        for doc_id, (item_id, _) in enumerate(injections)
        if best_similarity(texts[doc_id], items[item_id]) >= 0.8
    }
    exact_pairs = {
        (doc_id, item_id)
        for doc_id, (item_id, n_edits) in enumerate(injections)
        if not n_edits
    }
    assert exact_pairs <= matched_pairs <= similar_pairs
    assert (
        len(matched_pairs - exact_pairs) >= 0.95 * len(similar_pairs - exact_pairs) > 80
    )


def test_matching_ignores_formatting_and_excludes_fragments_and_shared_templates(spark):
    rng = random.Random(8)
    item = generate_text(rng, 40)
    template = generate_text(rng, 60)
    questions = [f"{template} {generate_text(rng, 10)}" for _ in range(8)]
    items = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (4, "one"),
            (None, "n o i d s"),
            *enumerate(questions, 10),
        ],
    )
    rows = [
        (1, "«" + item.upper().replace(" ", ",\n ") + "»"),
        (
            2,
            f"{generate_text(rng, 65_480)} {item} {generate_text(rng, 20_000)} {questions[3]}",
        ),
        (3, " ".join(item.split()[:20])),
        (4, " ".join(item.split()[20:])),
        (5, f"{template} {generate_text(rng, 30)}"),
        (None, "N.O.I.D.S."),
    ]
    docs = with_conflicting_columns(
        frame(spark, rows + make_edge_case_rows(), partitions=1)
    )
    flags = flag_contaminated(docs, items).collect()
    assert len(flags) == docs.count()
    expected = [
        (1, True, [1], 1.0),
        (2, True, [1, 13], 1.0),
        (None, True, [], 1.0),
        (9004, True, [4], 1.0),
    ]
    assert_same_rows([row for row in flags if row.contaminated], expected)

    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.dtypes == docs.dtypes
    assert_same_rows(
        clean_docs.select("doc_id", "text"),
        rows[2:5] + [row for row in make_edge_case_rows() if row[0] != 9004],
    )


def test_short_items_and_items_without_spaces_require_full_match(spark):
    # These questions are synthetic test data.
    items = [
        (1, "Zuka"),
        (2, "Who built Zuka?"),
        (3, "who built zuka"),
        (4, "a b c d"),
        (5, "祖卡城的第一座桥是谁建的？"),
    ]
    rows = [
        (1, "So, WHO built Zuka? Who built Zuka!"),
        (2, "who built zukas, a b c"),
        (3, "d c b a"),
        (4, "x a b c d"),
        (5, "请问祖卡城的第一座桥是谁建的呢"),
        (6, "请问祖卡城的天气怎么样"),
    ]
    matches = benchmark_matches(
        frame(spark, rows, partitions=1), benchmark(spark, items)
    )
    expected = [
        (1, 1, 3, 4, 1.0),
        (1, 2, 1, 4, 1.0),
        (1, 3, 1, 4, 1.0),
        (4, 4, 1, 5, 1.0),
        (5, 5, 2, 14, 1.0),
    ]
    assert_same_rows(matches.drop("doc_key"), expected)


def test_empty_benchmark_flags_no_documents(spark):
    assert_same_rows(
        flag_contaminated(frame(spark, [(1, "a b c d e f")]), benchmark(spark, [])),
        [(1, False, [], 0.0)],
    )
