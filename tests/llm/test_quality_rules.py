"""Tests for text quality measurements, filtering policies and rule ablations."""

import random
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.measurements import MEASUREMENTS, measure
from footfall.llm.quality_rules import (
    MINIMAL_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    compute_rule_ablations,
    apply_policy,
    build_rule_results,
    compare_policies,
    rule_mask,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    frame,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def by_definition(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_digits": sum(map(str.isdecimal, text)),
        "n_stops": sum(map(text.count, ".!?…。！？")),
        "n_unprintable": sum(map(text.count, "\x00�")),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_distinct_words": len(set(words)),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_stutters": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "longest_word": max(map(len, words), default=0),
        "n_lines": len(lines),
        "n_closed_lines": sum(
            split_words(line)[-1][-1] in ".!?…。！？" for line in lines
        ),
        "n_bullet_lines": sum(split_words(line)[0][0] in "-*•‣◦▪–" for line in lines),
        "n_ellipsis_lines": sum(
            split_words(line)[-1].endswith(("...", "…")) for line in lines
        ),
    }


TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "b ",
    "É",
    "long-enough-word ",
    " ",
    "\n",
    "\n",
    "\r",
    " ",
    "*",
    "7",
    ".",
    "...",
    "😀",
    "\x00",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_measurements_match_reference_implementation(texts):
    counts = measure(pa.array(texts))
    assert [
        {name: counts[name][i] for name in counts} for i in range(len(texts))
    ] == list(map(by_definition, texts))


def test_build_rule_results_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    rule_results = build_rule_results(with_conflicting_columns(frame(spark, rows)))
    expected = [
        (doc_id, *map(by_definition(text).get, MEASUREMENTS)) for doc_id, text in rows
    ]
    assert_same_rows(rule_results.drop("failures"), expected)
    assert not apply_policy(rule_results).filter("n_words = 0 AND kept").count()


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    """Build rule results for one clean document and several deliberately degraded variants."""
    words = generate_text(random.Random(6), 120).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 120, 10)]
    texts = [
        ".\n".join(lines),
        "\n".join(lines),
        "\n".join(f"•{line}" for line in lines),
        ".\n".join(lines).upper(),
        "### ".join(words) + ".",
        ".\n".join(lines[:2] * 6),
        lines[0] + ".",
    ]
    return build_rule_results(
        frame(spark, enumerate(texts)), str(tmp_path_factory.mktemp("ledger") / "table")
    )


def kept_ids(rule_results, policy):
    return sorted(
        row.doc_id
        for row in apply_policy(rule_results, policy).filter("kept").collect()
    )


def test_policies_filter_same_rule_results_differently(ledger):
    assert [
        row.failed_rules for row in apply_policy(ledger).orderBy("doc_id").collect()
    ] == [
        [],
        ["no_sentences"],
        ["mostly_bullets", "no_sentences"],
        ["shouting"],
        ["symbol_heavy"],
        ["repetitive", "duplicate_lines"],
        ["too_short"],
    ]
    assert [
        kept_ids(ledger, policy)
        for policy in (STRICT_POLICY, STANDARD_POLICY, MINIMAL_POLICY)
    ] == [[0], [0, 1], [0, 1, 2, 3, 4]]
    changes = compare_policies(ledger, MINIMAL_POLICY, STANDARD_POLICY)
    assert_same_rows(
        changes, [(True, True, 2, 240), (True, False, 3, 360), (False, False, 2, 130)]
    )


def test_ablation_matches_policy_with_rule_removed(ledger):
    report = {row.rule: row for row in compute_rule_ablations(ledger).collect()}
    assert report.keys() == {rule.name for rule in RULES}
    for name in (
        "no_sentences",
        "shouting",
        "repetitive",
        "duplicate_lines",
        "garbled",
    ):
        fatal, minor = (
            tuple(set(names) - {name})
            for names in (STANDARD_POLICY.fatal, STANDARD_POLICY.minor)
        )
        assert (
            report[name].regained_docs
            == len(kept_ids(ledger, replace(STANDARD_POLICY, fatal=fatal, minor=minor)))
            - 2
        )
    overlap = (
        report["no_sentences"].failing_docs,
        report["no_sentences"].always_with,
        report["no_sentences"].ever_with,
    )
    assert overlap == (
        2,
        rule_mask(["no_sentences"]),
        rule_mask(["no_sentences", "mostly_bullets"]),
    )
