"""Tests for line deduplication against a sequential, single-pass reference implementation."""

import random

from footfall.llm.lines import remove_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_native_plan,
    make_edge_case_rows,
    frame,
    rank,
    with_conflicting_columns,
)


def reference_line_dedup(rows, window):
    seen_windows, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        lines, removed_indices = text.split("\n") if text else [], set()
        non_blank_lines = [
            (i, content)
            for i, line in enumerate(lines)
            if (content := line.strip(" \t\x0b\x0c\r"))
        ]
        for start in range(len(non_blank_lines) - window + 1):
            line_indices, window_lines = zip(*non_blank_lines[start : start + window])
            if window_lines in seen_windows:
                removed_indices.update(range(line_indices[0], line_indices[-1] + 1))
            seen_windows.add(window_lines)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and deduplicated_text,
            len(lines),
            len(removed_indices),
        )
    return [results[row] for row in rows]


def test_removes_repeated_windows_across_and_within_documents(spark):
    rng = random.Random(5)
    lines = ["a", "b", " b\r", "c", "d", "é", "", "  "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in range(80)
    ] + make_edge_case_rows()
    result = remove_repeated_lines(with_conflicting_columns(frame(spark, rows)))
    assert_same_rows(result.drop("removed"), reference_line_dedup(rows, 3))
    assert_native_plan(result)


def test_merges_overlapping_windows_and_keeps_two_line_repeats(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\n\nc\nd\n\ny\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
    ]
    assert_same_rows(
        remove_repeated_lines(frame(spark, rows)).select("doc_id", "text", "removed"),
        [
            (1, "a\nb\nc\nd", []),
            (2, "x\n\ny", [(1, 6), (8, 11)]),
            (3, "a\nb\nz\nc\nd", []),
        ],
    )


def test_document_with_many_lines_and_spans_takes_linear_time(spark):
    text = "\n".join(f"a\nb\nc\nline {i}" for i in range(40_000))
    assert (
        remove_repeated_lines(frame(spark, [(1, text)])).first().n_removed == 3 * 39_999
    )
