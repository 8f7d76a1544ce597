"""Tests that streaming output matches the batch result regardless of micro-batch boundaries, restarts or crashes."""

import time
from dataclasses import replace
from datetime import timedelta

import pytest

from footfall.catalog import discover_queries
from footfall.operators.decode import decode_first
from footfall.operators.totals import DETAIL_TABLE, EVENT_COUNTS, LOGIN_COUNTS
from footfall.schemas import TABLE_SCHEMAS
from footfall.sinks.ledger import Ledger
from footfall.sources.logs import FileLog
from footfall.sources.text import read_lines
from footfall.sql_specs import sql_specs
from footfall.streaming.accounts import alerts_job, matches_job
from footfall.streaming.archive import event_archive_job, log_archive_job
from footfall.streaming.audit import audit_job, summarize_audit
from footfall.streaming.counts import TEAM_TABLE, team_counts_job
from footfall.streaming.distinct import daily_users_job, unique_counts_job
from footfall.streaming.event_job import QUARANTINE_TABLE, event_job, totals_job
from footfall.streaming.runner import StreamJob, stop_gracefully
from footfall.streaming.sessions import sessions_job
from tests.compare import assert_matches_sql, assert_same_rows
from tests.crashes import crash_after
from tests.samples import (
    FAILED_LOGIN,
    LOGIN,
    SIGN_UP,
    START,
    append_file,
    at,
    message,
    odd_tables,
    records,
    write_parquet,
)

STREAMED_TABLES = {
    "realtime_event_job": "event_messages",
    "stream_event_detail_append": "event_messages",
    "stream_event_count_day_upsert": "event_messages",
    "stream_login_signup_day_upsert": "event_messages",
    "stream_dedup_event_counts": "event_messages",
    "stream_device_latest_state": "event_messages",
    "stream_event_mirror": "event_messages",
    "stream_failed_login_alerts": "event_messages",
    "stream_login_users_day": "event_messages",
    "stream_signup_login_match": "event_messages",
    "stream_sliding_theme_counts": "event_messages",
    "stream_sql_job": "event_messages",
    "stream_user_sessions": "event_messages",
    "stream_team_event_counts": "event_history",
    "batch_word_count": "text_messages",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_output_matches_sql_spec_after_restarts_and_batch_replay(spark, tmp_path, name):
    tables = odd_tables(seed=1)
    source_table = STREAMED_TABLES[name]
    rows = tables.pop(source_table)
    for table, static_rows in tables.items():
        write_parquet(tmp_path / f"{table}.parquet", TABLE_SCHEMAS[table], static_rows)

    def run_batch(batch_no):
        append_file(
            tmp_path / f"{source_table}.parquet",
            rows[batch_no::3],
            TABLE_SCHEMAS[source_table],
        )
        return discover_queries()[name](spark, str(tmp_path), str(tmp_path / "out"))

    run_batch(0)
    with crash_after(Ledger, "write"):
        run_batch(1)
    assert_matches_sql(run_batch(2), sql_specs()[name], str(tmp_path))


class MicroBatchRunner:
    """Run a streaming job one micro-batch at a time, restarting it for each batch."""

    def __init__(self, spark, folder, make_job):
        self.spark = spark
        self.folder = folder
        self.make_job = make_job
        self.offset = 0

    def add(self, *values):
        append_file(self.folder / "log", records(values, self.offset))
        self.offset += len(values)

    def job(self):
        stream = FileLog(str(self.folder / "log"), max_files_per_batch=1).stream(
            self.spark
        )
        return self.make_job(stream, str(self.folder / "out"))

    def events(self, fields, *timestamps):
        """Process one event per timestamp and return the result, asserting that a direct Parquet read matches it."""
        self.add(
            *(
                message({"event_subject": "u", "event_time": timestamp, **fields})
                for timestamp in timestamps
            )
        )
        job = self.job().catch_up()
        result = job.result()
        table = next(iter(job.tables.values()))
        published = (
            self.spark.read.schema(result.schema)
            .parquet(table.path)
            .select(*result.columns)
        )
        assert_same_rows(published, result.collect())
        return result


def test_late_event_merges_two_sessions(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, sessions_job)
    later_session = ("u", at(days=40), at(days=40), 1)
    initial_sessions = [
        ("u", at(hours=22), at(hours=22), 1),
        ("u", at(hours=23), at(hours=23), 1),
        later_session,
    ]
    assert_same_rows(
        runner.events({}, at(hours=22), at(hours=23), at(days=40)), initial_sessions
    )
    assert_same_rows(
        runner.events({}, at(hours=22.5)),
        [("u", at(hours=22), at(hours=23), 3), later_session],
    )
    assert_same_rows(
        runner.events({}, at(hours=22.1)),
        [("u", at(hours=22), at(hours=23), 4), later_session],
    )


def test_session_start_moving_to_previous_day_leaves_no_stale_row(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, sessions_job)
    runner.events({}, at(hours=23.1))
    assert_same_rows(
        runner.events({}, at(hours=22.9)), [("u", at(hours=22.9), at(hours=23.1), 2)]
    )


def test_late_failed_login_triggers_retroactive_alerts(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, alerts_job)
    timestamps = [at(minutes=minute) for minute in (0, 3, 5, 7, 10)]
    assert_same_rows(runner.events(FAILED_LOGIN, *timestamps), [])
    late_ts = at(microseconds=1)
    assert_same_rows(
        runner.events(FAILED_LOGIN, late_ts),
        [("u", at(minutes=7), 5, START), ("u", at(minutes=10), 5, late_ts)],
    )


def test_alert_is_rewritten_only_when_changed(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, alerts_job)
    runner.events(FAILED_LOGIN, *[START] * 5, at(minutes=2))
    runner.events(FAILED_LOGIN, at(minutes=1))
    written_alerts = runner.job().tables["t_login_alert"].batch(1)
    assert_same_rows(
        written_alerts, [("u", at(minutes=1), 6, START), ("u", at(minutes=2), 7, START)]
    )


def test_matches_login_that_arrives_before_sign_up(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, matches_job)
    assert_same_rows(
        runner.events(
            LOGIN, at(seconds=-1), at(hours=24), at(hours=24, microseconds=1)
        ),
        [],
    )
    assert_same_rows(runner.events(SIGN_UP, START), [("u", START, 1, at(hours=24))])
    assert_same_rows(runner.events(LOGIN, START), [("u", START, 2, START)])
    assert_same_rows(runner.events(LOGIN, at(hours=-20)), [("u", START, 2, START)])


def test_archives_store_each_record_once_and_work_as_query_input(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, log_archive_job)
    for day in (0, -1):
        runner.add(
            message({"event_time": at(days=day), **LOGIN}), message(SIGN_UP), "ping"
        )
        runner.job().catch_up()
        MicroBatchRunner(spark, tmp_path, event_archive_job).job().catch_up()
    queries = discover_queries()
    archive_dir = str(tmp_path / "out")
    days = [START.date(), at(days=-1).date()]
    expected_counts = [(day, 1, 0) for day in days] + [(None, 0, 2)]
    assert_same_rows(
        queries["login_signup_day_backfill"](spark, archive_dir), expected_counts
    )
    assert_same_rows(
        queries["stream_batch_audit_log"](spark, archive_dir),
        [("t", 0, 0, 6, 6, 2, 2, 1)],
    )
    assert_same_rows(
        queries["late_day_restatement"](spark, archive_dir),
        [(day, 2, 1, 0, "restated") for day in days],
    )


def test_audit_logs_each_non_empty_batch_exactly_once(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, audit_job)
    runner.add(message({"event_time": START}), "ping", message({}))
    runner.add()
    runner.add(None, message({"event_time": "soon"}))
    with crash_after(Ledger, "write"):
        runner.job().catch_up()
    entries = runner.job().catch_up().result()
    assert_same_rows(entries, [(0, "t", 0, 0, 3, 3, 1, 1), (2, "t", 0, 3, 5, 2, 1, 1)])
    assert_same_rows(summarize_audit(entries), [("t", 0, 0, 5, 5, 2, 2, 2)])


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_event_job_recovers_from_crash_between_writes(spark, tmp_path, writes):
    runner = MicroBatchRunner(spark, tmp_path, event_job)
    runner.add(message({"event_time": START, **LOGIN}), "ping", message(SIGN_UP))
    initial_cached_count = len(spark.sparkContext._jsc.getPersistentRDDs())
    with crash_after(Ledger, "write", calls=writes):
        runner.job().catch_up()
    tables = runner.job().catch_up().tables
    assert tables[DETAIL_TABLE].read().count() == 2
    assert_same_rows(
        tables[EVENT_COUNTS.name].read(), [(START.date(), None, "ztxx_dl", 1)]
    )
    assert_same_rows(
        tables[LOGIN_COUNTS.name].read(), [(START.date(), 1, 0), (None, 0, 1)]
    )
    assert_same_rows(
        tables[QUARANTINE_TABLE].read(), [("t", 0, 1, START, None, "ping", "bad_json")]
    )
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_cached_count


def test_running_job_processes_new_files_and_stops_gracefully(spark, tmp_path):
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda stream, folder: totals_job(stream, [LOGIN_COUNTS], folder),
    )
    runner.add(message(LOGIN))
    job = runner.job()
    started_batches = []
    finished_batches = []

    def write_batch_with_delay(batch):
        started_batches.append(batch.number)
        time.sleep(0.5)
        job.write_batch(batch)
        finished_batches.append(batch.number)

    query = StreamJob(
        job.stream,
        write_batch_with_delay,
        job.tables,
        job.checkpoint_dir,
        timedelta(seconds=0.1),
    ).start()
    query.processAllAvailable()
    runner.add(message(LOGIN))
    while query.isActive and started_batches != [0, 1]:
        time.sleep(0.02)
    stop_gracefully(query)
    assert (finished_batches, query.isActive, query.exception()) == (
        [0, 1],
        False,
        None,
    )
    assert_same_rows(job.result(), [(None, 2, 0)])


def test_job_with_new_checkpoint_adds_to_existing_totals(spark, tmp_path):
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        lambda stream, folder: totals_job(stream, [LOGIN_COUNTS], folder),
    )
    runner.add(message(LOGIN))
    job = runner.job().catch_up()
    StreamJob(
        job.stream, job.write_batch, job.tables, str(tmp_path / "other-checkpoint")
    ).catch_up()
    assert_same_rows(job.result(), [(None, 2, 0)])


@pytest.mark.parametrize("make_job", [unique_counts_job, daily_users_job])
def test_stateful_job_rejects_existing_table_with_missing_checkpoint(
    spark, tmp_path, make_job
):
    runner = MicroBatchRunner(spark, tmp_path, make_job)
    runner.events({"uuid": "a"}, START)
    with pytest.raises(RuntimeError, match="restore the checkpoint"):
        replace(
            runner.job(), checkpoint_dir=str(tmp_path / "other-checkpoint")
        ).catch_up()


def test_members_added_while_job_runs_are_joined_to_past_and_new_events(
    spark, tmp_path
):
    def make_job(stream, folder):
        return team_counts_job(
            decode_first(stream),
            lambda: read_lines(spark, str(tmp_path / "members")),
            folder,
        )

    def read_team_counts():
        return spark.read.parquet(f"{tmp_path}/out/{TEAM_TABLE}").select(
            "event_date", "team", "events"
        )

    (tmp_path / "members").mkdir()
    runner = MicroBatchRunner(spark, tmp_path, make_job)
    runner.add(message({"event_time": START, "extend1": "e"}))
    query = replace(runner.job(), interval=timedelta(seconds=0.1)).start()
    try:
        query.processAllAvailable()
        assert_same_rows(read_team_counts(), [(START.date(), None, 1)])
        (tmp_path / "members" / "march").write_text("\x01".join(["202403", *"afrtge"]))
        runner.add(message({"event_time": at(days=1), "extend1": "e"}))
        while sum(progress["numInputRows"] for progress in query.recentProgress) < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        read_team_counts(), [(START.date(), "t", 1), (at(days=1).date(), "t", 1)]
    )


def test_file_log_respects_max_bytes_per_batch(spark, tmp_path):
    for offset in range(3):
        append_file(tmp_path / "log", records(["ping"], offset))
    two_file_byte_limit = 2 * (tmp_path / "log" / "part-0.parquet").stat().st_size + 100
    stream = FileLog(
        str(tmp_path / "log"), max_bytes_per_batch=two_file_byte_limit
    ).stream(spark)
    assert_same_rows(
        audit_job(stream).catch_up().result().select("batch_no", "records"),
        [(0, 2), (1, 1)],
    )


def test_event_job_triggers_every_three_seconds(spark, tmp_path, monkeypatch):
    runner = MicroBatchRunner(spark, tmp_path, event_job)
    runner.add()
    monkeypatch.setattr(StreamJob, "_start", lambda job, **trigger: trigger)
    assert runner.job().start() == {"processingTime": "3000 milliseconds"}
