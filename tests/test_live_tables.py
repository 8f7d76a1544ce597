"""Tests that streaming tables are readable as plain Parquet after every batch, even following a failure."""

import pytest

from footfall.operators.bounded import create_local_dataframe
from footfall.sinks.ledger import Ledger, sum_by_key
from footfall.sinks.live_tables import AppendOnlyTable, KeyedTable, partition_by_date
from tests.compare import assert_same_rows
from tests.samples import at

SCHEMA = "amount bigint, event_date date"
FIRST, SECOND = at().date(), at(days=1).date()


@pytest.fixture
def amounts(spark):
    return lambda *rows: create_local_dataframe(spark, rows, SCHEMA).coalesce(1)


@pytest.fixture
def plain(spark, tmp_path):
    return lambda: spark.read.parquet(f"{tmp_path}/t").select("amount", "event_date")


@pytest.fixture
def keyed(spark, tmp_path):
    return lambda **options: KeyedTable(
        spark,
        str(tmp_path),
        "t",
        SCHEMA,
        sum_by_key(["event_date"]),
        partition_by_date(),
        **options,
    )


@pytest.fixture
def appended(spark, tmp_path):
    return lambda: AppendOnlyTable(
        spark, str(tmp_path), "t", SCHEMA, partition_by_date(), batches_per_run=3
    )


def test_keyed_table_has_one_row_per_key_across_batches_and_restarts(
    keyed, amounts, plain
):
    table = keyed()
    table.write(amounts((5, FIRST), (1, None)), 0)
    initial_files = set(plain().inputFiles())
    for batch_id in range(1, 41):
        table = keyed(publish_every=8) if batch_id in (3, 20) else table
        table.write(amounts((1, SECOND)), batch_id)
    assert_same_rows(plain(), [(5, FIRST), (1, None), (40, SECOND)])
    assert_same_rows(plain(), table.read().collect())
    assert initial_files < set(plain().inputFiles()) and len(plain().inputFiles()) == 3


def test_unpublished_batch_is_published_with_next_batch(keyed, amounts, plain):
    keyed().write(amounts((1, FIRST)), 0)
    Ledger.write(keyed(), amounts((1, FIRST), (1, None)), 1)
    keyed().write(amounts((1, SECOND)), 2)
    assert not keyed().write(amounts((1, SECOND)), 2)
    keyed().write(amounts(), 3)
    assert_same_rows(plain(), [(2, FIRST), (1, None), (1, SECOND)])


def test_append_only_table_partitions_by_date_and_compacts_completed_runs(
    appended, amounts, plain, tmp_path
):
    table = appended()
    assert_same_rows(table.read(), [])
    for batch_id in range(7):
        table.write(amounts((batch_id, FIRST), (batch_id, None)), batch_id)
    assert_same_rows(
        plain(), [(batch_id, day) for batch_id in range(7) for day in (FIRST, None)]
    )
    assert_same_rows(table.read(), plain().collect())
    assert len(list((tmp_path / "t" / f"event_date={FIRST}").rglob("*.parquet"))) == 3
    assert [path.name for path in (tmp_path / "_ledgers" / "t").glob("batch*")] == [
        "batch=6"
    ]


def test_retrying_interrupted_append_does_not_duplicate_rows(
    appended, amounts, plain, monkeypatch
):
    original_mark_published = AppendOnlyTable._mark_published

    def crash_before_mark_published(table, before):
        if before is not None:
            raise RuntimeError("crash for the test")
        original_mark_published(table, before)

    appended().write(amounts((0, FIRST)), 0)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="crash for the test"
    ):
        patch.setattr(AppendOnlyTable, "_mark_published", crash_before_mark_published)
        appended().write(amounts((1, FIRST), (1, SECOND)), 1)
    assert not appended().write(amounts((1, FIRST), (1, SECOND)), 1)
    appended().write(amounts((2, SECOND)), 2)
    assert_same_rows(plain(), [(0, FIRST), (1, FIRST), (1, SECOND), (2, SECOND)])
