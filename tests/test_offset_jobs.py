"""Tests for consumers that resume using only the offset store."""

import json
import logging
from dataclasses import replace
from datetime import timedelta

import pytest

from footfall.operators.bounded import create_local_dataframe
from footfall.operators.offsets import assign_batch_steps
from footfall.schemas import RECORD_SCHEMA
from footfall.sinks.database import Database
from footfall.sinks.ledger import Ledger
from footfall.sinks.live_tables import AppendOnlyTable
from footfall.sinks.offset_store import (
    DatabaseOffsetStore,
    FolderOffsetStore,
    OffsetStore,
)
from footfall.sources.logs import (
    FileLog,
    KafkaLog,
    to_kafka_offsets,
    from_kafka_columns,
    from_kafka_offsets,
)
from footfall.streaming.consumer import start_offset
from footfall.streaming.offset_jobs import (
    DELIVERY_TABLE,
    consumer_recovery_job,
    counting_job,
    keeper_job,
)
from footfall.streaming.runner import StreamJob
from tests.compare import assert_same_rows
from tests.crashes import crash_after
from tests.samples import (
    START,
    append_file,
    message,
    records,
    records_frame,
    write_tables,
)

EVENT = message({"event_time": START, "event_id": "view"})


@pytest.fixture
def log(tmp_path):
    return FileLog(
        str(tmp_path / "log"), ["t"], max_files_per_batch=1, in_offset_order=True
    )


@pytest.fixture
def store(spark, tmp_path):
    return FolderOffsetStore(spark, str(tmp_path))


@pytest.fixture(params=["folder", "database"])
def any_store(spark, store, request):
    return (
        store
        if request.param == "folder"
        else DatabaseOffsetStore(Database.embedded(spark))
    )


def consume(log, store, output_dir):
    offset_ranges = keeper_job(log, store, "g", str(output_dir)).catch_up().result()
    return offset_ranges.select(
        "partition_id", "from_offset", "until_offset", "records"
    )


def test_offset_store_upserts_by_group_topic_and_partition(any_store):
    any_store.save("g", {("t", 0): 2**40, ("t", 1): 7, ("other", 0): 1})
    any_store.save("g", {("t", 0): 5})
    any_store.save("g ", {("t", 0): 9, ("t", 2): 9})
    assert any_store.load("g", ["t"]) == {("t", 0): 5, ("t", 1): 7}
    assert any_store.load("G") == {}


def test_keeper_job_resumes_without_gaps_or_duplicates(log, any_store, tmp_path):
    any_store.save("g", {("t", 0): 1})
    append_file(tmp_path / "log", records("abc") + records("xy", partition=1))
    append_file(tmp_path / "log", records([None, "e"], first_offset=5))
    with crash_after(OffsetStore, "save"):
        consume(log, any_store, tmp_path)
    assert any_store.load("g") == {("t", 0): 3, ("t", 1): 2}
    append_file(tmp_path / "log", records("z", first_offset=2, partition=1))
    with crash_after(Ledger, "write"):
        consume(log, any_store, tmp_path)
    assert_same_rows(
        consume(log, any_store, tmp_path), [(0, 1, 3, 2), (0, 5, 7, 2), (1, 2, 3, 1)]
    )
    assert any_store.load("g") == {("t", 0): 7, ("t", 1): 3}


def test_offsets_are_not_committed_when_no_records_are_consumed(log, store, tmp_path):
    store.save("g", {("t", 0): 99})
    append_file(tmp_path / "log", records("abc") + records("xy", partition=1))
    assert_same_rows(consume(log, store, tmp_path), [])
    assert store.load("g") == {("t", 0): 99}


def test_partition_discovered_after_startup_resumes_from_stored_offset(
    log, store, tmp_path
):
    store.save("g", {("t", 0): 0, ("t", 1): 2})
    append_file(tmp_path / "log", records("a"))
    job = keeper_job(log, store, "g", str(tmp_path))
    append_file(
        tmp_path / "log", records("xyz", partition=1) + records("new", partition=2)
    )
    offset_ranges = (
        job.catch_up().result().select("partition_id", "from_offset", "until_offset")
    )
    assert_same_rows(offset_ranges, [(0, 0, 1), (1, 2, 3), (2, 0, 3)])


def test_keeper_job_reprocesses_records_after_offset_rewind(log, store, tmp_path):
    store.save("g", {("t", 0): 0})
    append_file(tmp_path / "log", records("abc"))
    consume(log, store, tmp_path)
    assert_same_rows(consume(log, store, tmp_path), [(0, 0, 3, 3)])
    store.save("g", {("t", 0): 2})
    assert_same_rows(consume(log, store, tmp_path), [(0, 0, 3, 3), (0, 2, 3, 1)])


def test_out_of_order_files_are_read_in_one_batch(store, tmp_path):
    store.save("g", {("t", 0): 0})
    append_file(tmp_path / "log", records("cd", first_offset=2))
    append_file(tmp_path / "log", records("ab"))
    unordered_log = FileLog(str(tmp_path / "log"), max_files_per_batch=1)
    assert_same_rows(consume(unordered_log, store, tmp_path), [(0, 0, 4, 4)])


def test_totals_and_offsets_are_consistent_after_crash_before_offset_commit(
    log, store, tmp_path
):
    def run_counting_job():
        return counting_job(log, store, "g", str(tmp_path)).catch_up().result()

    store.save("g", {("t", 0): 1})
    append_file(tmp_path / "log", records([EVENT] * 3))
    append_file(tmp_path / "log", records([EVENT, "ping"], first_offset=3))
    with crash_after(Ledger, "write"):
        run_counting_job()
    assert store.load("g") == {("t", 0): 1}
    assert_same_rows(run_counting_job(), [(START.date(), None, "view", 3)])
    assert store.load("g") == {("t", 0): 5}
    store.save("g", {("t", 0): 0})
    assert_same_rows(run_counting_job(), [(START.date(), None, "view", 3)])


def test_late_file_with_lower_offsets_does_not_rewind_committed_offset(store, tmp_path):
    def make_job():
        return counting_job(FileLog(str(tmp_path / "log")), store, "g", str(tmp_path))

    store.save("g", {("t", 0): 0})
    append_file(tmp_path / "log", records([EVENT] * 2, first_offset=2))
    query = replace(make_job(), interval=timedelta(seconds=0.1)).start()
    try:
        query.processAllAvailable()
        append_file(tmp_path / "log", records([EVENT] * 2))
        while (
            sum(progress["numInputRows"] > 0 for progress in query.recentProgress) < 2
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert store.load("g") == {("t", 0): 4}
    assert_same_rows(make_job().catch_up().result(), [(START.date(), None, "view", 4)])


@pytest.mark.parametrize("max_bytes", [0, 1, 9, 40])
def test_batch_steps_respect_offset_order_and_byte_and_record_limits(spark, max_bytes):
    values = [
        None,
        "",
        "a",
        "é" * 3,
        "b" * 50,
        "cc",
        None,
        None,
        None,
        None,
        "dddd",
        "e" * 9,
    ] * 2
    log = records(values, first_offset=16_375) + records(values, partition=1)
    rows = sorted(
        assign_batch_steps(
            create_local_dataframe(spark, log, RECORD_SCHEMA), max_bytes, 4
        ).collect(),
        key=lambda row: row[:3],
    )
    assert [row[:-1] for row in rows] == log and [row.step for row in rows] == sorted(
        row.step for row in rows
    )
    for step in {row.step for row in rows}:
        sizes = [
            len((row.record_value or "").encode()) for row in rows if row.step == step
        ]
        assert len(sizes) == 1 or (len(sizes) <= 4 and sum(sizes) <= max_bytes)


def test_recovery_resets_offsets_and_processes_backlog_in_bounded_batches_despite_crash(
    spark, tmp_path, caplog
):
    log = [
        record
        for partition in range(4)
        for record in records(["ab", None, "cd", "é"], 10, partition)
    ]
    offsets = [
        ("t", 0, "g", 11),
        ("t", 1, "g", None),
        ("t", 2, "g", 99),
        ("t", 0, "other", 5),
    ]
    data_dir = write_tables(tmp_path, event_messages=log, consumer_offsets=offsets)
    output_dir = f"{tmp_path}/out"

    def run_recovery_job():
        return consumer_recovery_job(
            spark, data_dir, output_dir, "g", reset="earliest", batch_share=0.6
        )

    with crash_after(AppendOnlyTable, "write", calls=3):
        run_recovery_job()
    assert "t-2: the position of g is ahead; reset to 10" in caplog.messages
    assert FolderOffsetStore(spark, output_dir).load("g") == {
        ("t", 0): 14,
        ("t", 1): 11,
        ("t", 2): 10,
        ("t", 3): 10,
    }
    report = run_recovery_job()
    assert_same_rows(
        report.drop("topic", "batches", "max_batch_bytes"),
        [
            (0, "valid", 11, 14, 3, 4),
            (1, "expired", 10, 14, 4, 6),
            (2, "ahead", 10, 14, 4, 6),
            (3, "unset", 10, 14, 4, 6),
        ],
    )
    assert all(
        row.batches >= 1 and 0 < row.max_batch_bytes <= 0.6 * 22
        for row in report.collect()
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/{DELIVERY_TABLE}").drop("batch_no", "run"),
        log[1:],
    )
    assert FolderOffsetStore(spark, output_dir).load("other") == {("t", 0): 5}


def test_reset_policies_handle_unset_expired_valid_and_beyond_end_offsets():
    expected = {
        "keep": [20, 3, 15, 99],
        "nearest": [20, 10, 15, 20],
        "earliest": [10, 10, 15, 10],
        "latest": [20, 20, 15, 20],
    }
    for policy, start_offsets in expected.items():
        assert [
            start_offset(offset, range(10, 20), policy) for offset in (None, 3, 15, 99)
        ] == start_offsets


def test_kafka_starting_offsets_are_clamped_to_available_range(
    spark, store, tmp_path, monkeypatch
):
    requested_offsets = []
    broker_offsets = {
        "earliest": {("t", 0): 10, ("t", 1): 10},
        "latest": {("t", 0): 20, ("t", 1): 20},
    }
    monkeypatch.setattr(
        KafkaLog, "_offsets_at", lambda log, spark, boundary: broker_offsets[boundary]
    )
    monkeypatch.setattr(
        KafkaLog, "stream", lambda log, spark, starts: requested_offsets.append(starts)
    )
    store.save("g", {("t", 0): 3, ("t", 1): 99})
    keeper_job(KafkaLog("broker.example:9092", ["t"]), store, "g", str(tmp_path))
    assert requested_offsets == [store.load("g")] == [{("t", 0): 10, ("t", 1): 20}]


def test_keeper_job_logs_each_batch_and_triggers_every_five_seconds(
    log, store, tmp_path, caplog, monkeypatch
):
    store.save("g", {("t", 0): 1})
    append_file(tmp_path / "log", records("abc"))
    with caplog.at_level(logging.INFO, "footfall"):
        consume(log, store, tmp_path)
    assert {"batch 0 of g: 2 records", "t-0: offsets [1, 3)"} <= set(caplog.messages)
    monkeypatch.setattr(StreamJob, "_start", lambda job, **trigger: trigger)
    assert keeper_job(log, store, "g", str(tmp_path)).start() == {
        "processingTime": "5000 milliseconds"
    }


def test_kafka_starts_from_given_offsets_or_latest():
    kafka = KafkaLog("broker.example:9092", ["t"], 9000, {"kafka.group.id": "g"})
    assert kafka.source_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.group.id": "g",
        "subscribe": "t",
        "maxOffsetsPerTrigger": "9000",
        "maxRecordsPerPartition": "20000",
        "startingOffsets": "latest",
    }
    offsets = {("t", 0): 15, ("t", 1): 0}
    assert json.loads(kafka.source_options(offsets)["startingOffsets"]) == {
        "t": {"0": 15, "1": -2}
    }
    assert from_kafka_offsets(to_kafka_offsets(offsets)) == offsets


def test_kafka_columns_are_mapped_to_record_schema(spark):
    kafka_df = spark.sql(
        "select cast(null as binary) key, cast('直播' as binary) value, 't' topic, 3 partition, "
        "7L offset, timestamp '2024-03-10 01:00:00' timestamp, 0 timestampType"
    )
    assert from_kafka_columns(kafka_df).dtypes == records_frame(spark, []).dtypes
    assert_same_rows(from_kafka_columns(kafka_df), [("t", 3, 7, START, None, "直播")])
