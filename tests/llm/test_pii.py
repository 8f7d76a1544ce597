"""Tests for PII detection: rule-based spans against reference regexes, and model predictions on unseen text.

All addresses and numbers in this file are synthetic.
"""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.boosting import fit_boosted_trees
from footfall.llm.pii import detect_pii, fit_detector
from footfall.llm.pii_candidates import generate_candidates
from footfall.llm.pii_examples import ANNOTATED_SCHEMA, generate_synthetic_examples
from footfall.operators.bounded import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, frame, with_conflicting_columns


def reference_pii_spans(text):
    def get_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(float, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 14 <= len(get_digits(s)) <= 19 and passes_luhn(get_digits(s)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(get_digits(s)) <= 15),
    }
    matches = [
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])),
        key=lambda s: s[1],
    )


TEXT_FRAGMENTS = [
    "a",
    "é",
    "_",
    "@",
    "b.c",
    ".",
    ".1",
    ".256",
    "0007",
    " ",
    "-",
    "+",
    "+1",
    "(",
    "4111",
    "1111",
    "😀",
    "x@y.z",
    "1.2.3.4",
    "4111111111111111",
    "+1 (202) 555-0143",
]


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_rule_based_spans_equal_valid_leftmost_regex_matches(text):
    rule_spans = [
        span[:3] for _, span, _ in generate_candidates(pa.array([text])) if span.certain
    ]
    assert sorted(rule_spans) == sorted(reference_pii_spans(text))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] > 0) ^ (features[:, 2] > 0.5)
    trees = fit_boosted_trees(features[:2000], labels[:2000], n_trees=20, depth=3)
    assert ((trees.margins(features[2000:]) > 0) == labels[2000:]).mean() > 0.97


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


@pytest.fixture(scope="module")
def detector(docs):
    return fit_detector(generate_synthetic_examples(docs))


def test_detector_has_high_recall_and_precision_on_unseen_examples(docs, detector):
    examples = generate_synthetic_examples(docs, count=2000, seed=1).collect()
    expected = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    spans = detector.find(pa.array([example.text for example in examples]))
    detected = {
        (i, *span[:3]): span.certain
        for i, doc_spans in enumerate(spans)
        for span, _ in doc_spans
    }
    model_spans = {span for span, certain in detected.items() if not certain}
    assert len(expected & detected.keys()) > 0.93 * len(expected)
    assert len(model_spans & expected) > 0.95 * len(model_spans) > 0.4 * len(expected)


@pytest.mark.parametrize(
    "before, value, after, kind",
    [
        ("You can reach the desk on ", "(415) 555-0132", " until five.", "phone"),
        ("Her phone number is ", "4155550132", ".", "phone"),
        ("Questions go to ", "jo.doe [at] example [dot] org", " please", "email"),
        ("Écrivez à ", "rené@example.fr", "", "email"),
        ("The request came from ", "2001:db8:85a3::8a2e:370:7334", " at noon", "ip"),
        ("Paid with ", "4111 1111 1111 1111", " 12 27 yesterday", "card"),
        ("SSN ", "123-45-6789", " on file", "ssn"),
        ("Send it to ", "GB82 WEST 1234 5698 7654 32", " today", "iban"),
    ],
)
def test_model_detects_pii_missed_by_rules(detector, before, value, after, kind):
    (detected,) = detector.find(pa.array([before + value + after]))
    assert [span for span, _ in detected] == [
        (kind, len(before), len(before + value), False)
    ]


def test_detector_ignores_non_pii_numbers(detector):
    texts = [
        "Your order 4155550132 has left the depot.",
        "Released on 2021-03-14 12:30:45 as build 10.0.19041.1237.",
        "The war of 1914-1918 cost 16 500 000 lives; pi is 3.1415926.",
        "ISBN 978-3-161-48410-0, and the shop is at example.com or at noon.",
    ]
    assert detector.find(pa.array(texts)) == [[]] * len(texts)


def test_redaction_handles_long_texts_and_edge_case_rows(spark, detector):
    long_text = (
        "7" * 50_000 + " " + "a" * 50_000 + "@ " + "1." * 2000 + "999.999.999 😀"
    )
    rows = [
        *make_edge_case_rows(),
        (1, "😀 a.b@example.com, +1 (202) 555-0143 and 10.0.0.1"),
        (2, long_text + " z@example.org"),
    ]
    result = detect_pii(
        with_conflicting_columns(frame(spark, rows)), detector
    ).collect()
    ip_spans = [("ip", 100_003 + 8 * i, 100_010 + 8 * i) for i in range(500)]
    expected = {
        1: reference_pii_spans(rows[-2][1]),
        2: [*ip_spans, ("email", len(long_text) + 1, len(rows[-1][1]))],
    }
    assert_same_rows(
        [
            (row.doc_id, [span[:3] for span in row.spans if span.certain])
            for row in result
        ],
        [(doc_id, expected.get(doc_id, [])) for doc_id, _ in rows],
    )
    redacted = {row.doc_id: row.redacted for row in result}
    assert (redacted[1], redacted[9001], redacted[9004]) == (
        "😀 <EMAIL>, <PHONE> and <IP>",
        "",
        "one",
    )
    assert redacted[2].endswith("😀 <EMAIL>")


def test_fit_detector_rejects_annotations_without_candidates(spark):
    with pytest.raises(ValueError, match="too few candidates"):
        fit_detector(
            create_local_dataframe(
                spark, [(None, None), ("plain", [])], ANNOTATED_SCHEMA
            )
        )
