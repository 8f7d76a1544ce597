"""Tests for resuming a pipeline after a failure and summarizing each stage's output."""

import pytest
from pyspark.sql.functions import raise_error

from footfall.llm.stages import summarize_stages, run_stages
from footfall.operators.bounded import create_local_dataframe
from tests.compare import assert_same_rows

ROWS = [(1, "é", "web"), (2, None, None), (2, None, None), (3, "abc", "web")]


@pytest.fixture
def docs(spark):
    return create_local_dataframe(
        spark, ROWS, "doc_id bigint, text string, source string"
    )


def test_reruns_only_incomplete_or_invalidated_stages(docs, tmp_path):
    calls = []

    def make_filter_stage(name, condition):
        def stage(spark, df, data_dir):
            calls.append(name)
            return df.filter(condition)

        return name, stage

    first = make_filter_stage("first", "doc_id > 1")
    second = make_filter_stage("second", "doc_id < 3")
    with pytest.raises(Exception, match="crash for the test"):
        run_stages(
            docs,
            [
                first,
                make_filter_stage("second", raise_error("crash for the test").isNull()),
            ],
            "",
            str(tmp_path),
        )
    for _ in range(2):
        assert_same_rows(
            run_stages(docs, [first, second], "", str(tmp_path))["second"], ROWS[1:3]
        )
    assert calls == ["first", "second", "second"]
    assert_same_rows(run_stages(docs, [second], "", str(tmp_path))["second"], ROWS[:3])


def test_summary_counts_rows_and_bytes_per_stage_and_source(docs):
    summary = summarize_stages(
        {"input": docs, "kept": docs.filter("doc_id = 1"), "none": docs.limit(0)}
    )
    assert_same_rows(
        summary,
        [(0, "input", "web", 2, 5), (0, "input", None, 2, 0), (1, "kept", "web", 1, 2)],
    )
