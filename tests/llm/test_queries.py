"""Tests for the queries: parity with reference SQL, empty input, and CLI execution."""

import subprocess
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark import cloudpickle

from footfall.llm import queries
from footfall.llm.__main__ import QUERIES, main
from footfall.llm.measurements import measure
from tests.compare import SPARK_TYPES, assert_same_rows
from tests.llm.corpora import write_corpus

STATEMENTS = {
    path.stem: path.read_text("utf-8")
    for path in sorted(Path(queries.__file__).parent.glob("*.sql"))
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_root, tmp_path, monkeypatch, name):
    monkeypatch.setattr("footfall.llm.__main__.session", lambda app_name: spark)
    main([name, "--data", f"{data_root}/sf0.001", "--output", f"{tmp_path}/result"])
    connection = duckdb.connect()
    connection.read_parquet(f"{data_root}/sf0.001/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(STATEMENTS[name])
    result = spark.read.parquet(f"{tmp_path}/result")
    expected_dtypes = [
        (column, SPARK_TYPES[str(dtype)])
        for column, dtype in zip(expected.columns, expected.types)
    ]
    assert result.dtypes[: len(expected_dtypes)] == expected_dtypes
    assert_same_rows(result.select(*expected.columns), expected.fetchall())


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_pickled_task_code_runs_without_package_installed():
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b']))['n_words'])"
    assert (
        subprocess.check_output(
            [sys.executable, "-I", "-c", script], input=cloudpickle.dumps(measure)
        )
        == b"[2]\n"
    )
