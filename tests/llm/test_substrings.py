"""Tests comparing the FM-index and substring deduplication with brute-force search."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.fm_index import FMIndex
from footfall.llm.substrings import remove_repeated_substrings
from footfall.llm.succinct import WaveletTree
from footfall.llm.texts import Words
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    apply_random_edits,
    frame,
    generate_text,
    rank,
    with_conflicting_columns,
    split_words,
)


def texts_with_ids(alphabet):
    return st.lists(
        st.tuples(st.text(alphabet, max_size=30), st.integers(-2, 5)),
        min_size=1,
        max_size=6,
    )


def as_words(texts):
    return Words.of(pa.array([" ".join(text) for text, _ in texts])), np.array(
        [doc_id for _, doc_id in texts]
    )


@settings(max_examples=150, deadline=None, database=None)
@given(texts_with_ids("abc"), texts_with_ids("abcd"), st.integers(1, 12))
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    indexed, queries, depth
):
    lengths, doc_ids = FMIndex(*as_words(indexed), depth).matching_statistics(
        *as_words(queries)
    )
    expected = []
    for text, query_id in queries:
        for start in range(len(text)):
            prefixes = [
                text[start:end]
                for end in range(start + 1, min(start + depth, len(text)) + 1)
            ]
            matches = [
                (len(prefix), -doc_id)
                for prefix in prefixes
                for doc, doc_id in indexed
                if doc_id < query_id and prefix in doc
            ]
            expected.append(max(matches, default=(0, 0)))
    assert list(zip(lengths, -doc_ids * (lengths > 0))) == expected


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    counts = 20_000 // np.arange(1, 2001)
    symbols = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(counts)), counts)
    )
    tree = WaveletTree(symbols)
    probs = counts / counts.sum()
    assert (
        sum(bits.words.nbytes * 8 for bits, *_ in tree.levels) / len(symbols)
        < 1 - (probs * np.log2(probs)).sum()
    )
    assert tree.rank(
        np.arange(len(counts)), np.full((1, len(counts)), len(symbols))
    ).tolist() == [counts.tolist()]


def brute_force_dedup(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for ngram in get_ngrams(text):
            first_seen.setdefault(ngram, rank(doc_id))
    for doc_id, text in rows:
        matches = {
            i: first_seen[ngram]
            for i, ngram in enumerate(get_ngrams(text))
            if first_seen[ngram] < rank(doc_id)
        }
        removed = {start + offset for start in matches for offset in range(window)}
        remaining = [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]
        yield doc_id, remaining, len(split_words(text)), len(removed), sorted(
            removed
        ), sorted(set(matches.values()))


def assert_matches_brute_force(spark, rows, window, **kwargs):
    result = remove_repeated_substrings(
        with_conflicting_columns(frame(spark, rows)), window, **kwargs
    ).collect()
    removed_positions = [
        [i for span in row.removed for i in range(*span)] for row in result
    ]
    assert_same_rows(
        [
            (r.doc_id, split_words(r.text), r.n_words, r.n_removed, pos, r.copied_from)
            for r, pos in zip(result, removed_positions)
        ],
        brute_force_dedup(rows, window),
    )


@pytest.mark.parametrize("crowd", [4096, 2])
def test_dedup_is_exact_for_shared_passages_duplicates_and_edge_case_rows(spark, crowd):
    rng = random.Random(2)
    passages = [generate_text(rng, length) for length in (30, 49, 50, 51, 80, 200)]
    texts = [
        " ".join(
            apply_random_edits(rng, rng.choice(passages), rng.choice((0, 0, 1)))
            + " "
            + generate_text(rng, 5)
            for _ in "ab"
        )
        for _ in range(120)
    ]
    rows = list(enumerate(texts + texts[:10])) + make_edge_case_rows()
    assert_matches_brute_force(spark, rows, 50, crowd=crowd)


@pytest.mark.parametrize("window", [1, 7])
def test_dedup_is_exact_for_small_vocabulary_with_skewed_anchors(spark, window):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(spark, rows, window, crowd=20)


def test_dedup_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c d"), (2, " x\n\ny\ta  b\nc z\n"), (3, "k b c d")]
    result = remove_repeated_substrings(frame(spark, rows), window=3).select(
        "doc_id", "text"
    )
    assert_same_rows(result, [(1, "a b c d"), (2, " x\n\ny\tz\n"), (3, "k ")])
