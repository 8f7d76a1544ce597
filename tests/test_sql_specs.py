"""Tests that each query matches its SQL spec, if it has one, and that all queries handle empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from footfall.catalog import discover_queries
from footfall.sql_specs import sql_specs
from tests.compare import assert_matches_sql, assert_scalable_plan
from tests.samples import write_tables

QUERIES = discover_queries()
SPECS = sql_specs()
CASES = [(dataset, name) for dataset in ("typical", "odd") for name in SPECS] + [
    ("empty", name) for name in QUERIES
]


def check(spark, tables, name, data_dir):
    result = QUERIES[name](spark.newSession(), data_dir)
    if tables == "empty":
        expected_row_count = (
            36 if name == "event_column_profile" else 0
        )  # The profile has one row per string column.
        assert len(result.collect()) == expected_row_count
    else:
        assert_matches_sql(result, SPECS[name], data_dir)
    assert_scalable_plan(result)


@pytest.fixture(scope="module")
def checks(request, spark, data_root, odd_dir, tmp_path_factory):
    """Yield a future for each selected case. Cases run concurrently because a small query uses only one core."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty-tables"))
    data_dirs = {"typical": f"{data_root}/sf0.01", "odd": odd_dir, "empty": empty_dir}
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            case: pool.submit(check, spark, *case, data_dirs[case[0]])
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(checks, case):
    checks[case].result()
