"""Tests for incremental loads of the merged detail table and the star schema."""

import pytest

from footfall.plans.detail import merge
from footfall.plans.detail.merge import CURRENT_TABLE, change_feed_merge
from footfall.plans.detail.star import (
    DIMENSIONS,
    FACT_FIELDS,
    StarSchema,
    event_star_schema_load,
)
from tests.compare import assert_same_rows, query_duckdb
from tests.samples import (
    START,
    at,
    event_row,
    events_frame,
    message,
    records,
    write_tables,
)


def test_incremental_merge_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    history = [
        event_row({"id": str(day), "event_time": at(days=day)}) for day in range(4)
    ]

    def run_merge(*values):
        write_tables(tmp_path, event_history=history, event_messages=records(values))
        return change_feed_merge(spark, str(tmp_path), f"{tmp_path}/out").select(
            "id", "event_time"
        )

    unchanged_file = min(run_merge("ping", message({})).inputFiles())
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/t_change_quarantine").select(
        "record_value", "reason"
    )
    assert_same_rows(quarantine_df, [("ping", "bad_json"), (message({}), "no_id")])

    update_message = message(
        {"id": "1", "event_time": at(days=2)}, {"id": "9"}, kind="UPDATE"
    )
    expected = [("0", START), ("1", at(days=2)), ("2", at(days=2)), ("9", None)]
    assert_same_rows(run_merge(update_message), [*expected, ("3", at(days=3))])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(merge, "rewrite_partitions", None)
        run_merge(message({"id": "3"}, kind="DELETE"))
    assert_same_rows(run_merge(), expected)
    assert (
        unchanged_file
        in spark.read.parquet(f"{tmp_path}/out/{CURRENT_TABLE}").inputFiles()
    )


def test_dimension_members_have_unique_keys_and_correct_fact_counts(
    spark, odd_dir, tmp_path
):
    expected = [
        row
        for name, fields in DIMENSIONS.items()
        for row in query_duckdb(
            odd_dir,
            f"SELECT '{name}', {', '.join([*fields, 'NULL', 'NULL'][:3])}, "
            f"if(count(topic) < count(*), 'history', 'messages'), count(*) "
            f"FROM all_events GROUP BY {', '.join(fields)}",
        )
    ]
    members = event_star_schema_load(spark, odd_dir, str(tmp_path)).collect()
    assert_same_rows([(*row[:4], *row[5:]) for row in members], expected)
    assert len(
        {(row.dimension, row.member_key) for row in members if row.member_key}
    ) == len(members)
    assert_same_rows(event_star_schema_load(spark, odd_dir, str(tmp_path)), members)
    key_columns = [f"{name}_key" for name in DIMENSIONS]
    assert spark.read.parquet(f"{tmp_path}/f_event").drop("batch").columns == [
        *key_columns,
        *FACT_FIELDS,
    ]


def test_failed_batch_must_be_retried_before_loading_next_batch(
    spark, tmp_path, monkeypatch
):
    star_schema = StarSchema(spark, str(tmp_path))
    events_df = events_frame(spark, [{"event_subject": "u"}])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(star_schema.dimensions["client"], "write", None)
        star_schema.load(events_df, "monday")
    with pytest.raises(RuntimeError, match="monday"):
        star_schema.load(events_df, "tuesday")
    assert star_schema.load(events_df, "monday") and not star_schema.load(
        events_df, "monday"
    )
    assert_same_rows(star_schema.dimensions["user"].read(), [(1, "u", "monday")])
