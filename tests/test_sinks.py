"""Tests for sink idempotency: repeated or interrupted writes produce the same tables as a single write."""

from datetime import date

import pytest

from footfall.catalog import discover_queries
from footfall.operators.bounded import create_local_dataframe
from footfall.operators.totals import DETAIL_TABLE, LOGIN_COUNTS
from footfall.plans.teams.lines import archive_lines, dated_text_export
from footfall.plans.totals.lateness import build_daily_figures, restate_daily_figures
from footfall.sinks.database import Database
from footfall.sinks.ledger import Ledger, sum_by_key
from footfall.sinks.offset_store import DatabaseOffsetStore
from footfall.sources.logs import FileLog
from footfall.streaming.event_job import totals_job
from tests.compare import assert_same_rows, query_duckdb, collect_rows
from tests.samples import (
    LOGIN,
    START,
    append_file,
    at,
    event_row,
    events_frame,
    message,
    records,
    records_frame,
    write_tables,
)

COUNTS_SCHEMA = "name string, amount bigint"


@pytest.fixture
def counts(spark):
    return lambda *rows: create_local_dataframe(spark, rows, COUNTS_SCHEMA)


@pytest.fixture
def open_ledger(spark, tmp_path):
    return lambda: Ledger(
        spark, str(tmp_path), COUNTS_SCHEMA, sum_by_key(["name"]), compact_every=2
    )


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def test_ledger_applies_each_batch_exactly_once(open_ledger, counts):
    ledger = open_ledger()
    ledger.seed(counts(("a", 10), (None, 1)))
    assert ledger.write(counts(("a", 2), (None, 1), ("b", 1)), 0)
    assert not open_ledger().write(counts(("a", 2)), 0)
    open_ledger().seed(counts(("a", 99)))
    assert_same_rows(ledger.read(), [("a", 12), (None, 2), ("b", 1)])
    assert_same_rows(ledger.read(before=0), [("a", 10), (None, 1)])


def test_ledger_ignores_uncommitted_batch(open_ledger, counts, tmp_path):
    ledger = open_ledger()
    append_file(tmp_path / "batch=0", [("a", 1)], COUNTS_SCHEMA)
    assert_same_rows(ledger.read(), [])
    ledger.write(counts(("a", 1), ("b", 1)), 0)
    assert_same_rows(ledger.read(), [("a", 1), ("b", 1)])


def test_compaction_preserves_totals_and_deletes_only_current_writer_directories(
    open_ledger, counts, tmp_path
):
    open_ledger().write(counts(("a", 1)), 0)
    ledger = open_ledger()
    for batch_no in range(1, 9):
        ledger.write(counts(("a", 1)), batch_no, note=str(batch_no))
        assert_same_rows(ledger.read(before=batch_no), [("a", batch_no)])
    assert_same_rows(ledger.read(), [("a", 9)])
    assert (ledger.next_batch_no(), ledger.last_note()) == (9, "8")
    assert ledger.entries().count() <= 3
    assert (tmp_path / "batch=0").exists() and not (tmp_path / "batch=1").exists()


def test_compaction_preserves_seed_files_and_handles_skipped_batches(
    open_ledger, counts
):
    ledger = open_ledger()
    ledger.seed(counts(("a", 100)))
    seed_files = set(ledger.entries().inputFiles())
    batch_numbers = [1, 3, 4, 6, 7, 9, 12, 16, 17]
    for batch_no in batch_numbers:
        ledger.write(counts(("a", batch_no)), batch_no)
    assert_same_rows(
        open_ledger().entries(),
        [("a", 100), ("a", sum(batch_numbers[:-2])), ("a", 16), ("a", 17)],
    )
    assert seed_files <= set(ledger.entries().inputFiles())


def test_compacted_log_preserves_entries_and_last_note_after_crash(
    spark, counts, tmp_path
):
    def open_log():
        return Ledger(
            spark,
            str(tmp_path),
            COUNTS_SCHEMA,
            lambda entries: entries.coalesce(1),
            compact_every=2,
        )

    for batch_no in range(4):
        open_log().write(counts(("a", batch_no)), batch_no, note=str(batch_no))
    with pytest.raises(Exception, match="crash for the test"):
        open_log().write(
            counts(("a", 4))
            .repartition(1)
            .filter("raise_error('crash for the test') is null"),
            4,
            "4",
        )
    assert (open_log().next_batch_no(), open_log().last_note()) == (4, "3")
    open_log().write(counts(("a", 4)), 4, note="4")
    assert_same_rows(open_log().read(), [("a", batch_no) for batch_no in range(5)])
    assert len(open_log().entries().inputFiles()) == 2


@pytest.fixture
def machine_in_asia(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("Asia/Shanghai"))
    yield
    timezone_class.setDefault(original_timezone)


def create_table(database, definition, *rows):
    with database._connect() as session:
        session.execute(f"CREATE TABLE {definition}")
        session.execute(f"INSERT INTO {definition.split()[0]} VALUES {', '.join(rows)}")


def test_offset_store_reuses_externally_created_table(database):
    key_columns = '"topic" VARCHAR(255) NOT NULL, "partition" INT NOT NULL, "groupid" VARCHAR(255) NOT NULL'
    definition = f't_offset ({key_columns}, "offset" BIGINT, PRIMARY KEY ("topic", "partition", "groupid"))'
    create_table(database, definition, "('t', 0, 'g', 9)", "('t', 1, 'g', NULL)")
    store = DatabaseOffsetStore(database)
    store.save("g", {("t", 0): 4, ("t", 2): 2**40})
    assert store.load("g") == {("t", 0): 4, ("t", 1): 0, ("t", 2): 2**40}


def test_jdbc_connections_and_batch_size_are_configurable(spark):
    session = spark.newSession()
    for name, value in {
        "url": "jdbc:derby:unused",
        "connections": "3",
        "batchsize": "50",
    }.items():
        session.conf.set(f"spark.footfall.jdbc.{name}", value)
    database = Database.from_settings(session)
    assert (database.connections, database.properties) == (3, {"batchsize": "50"})


def test_totals_job_upserts_through_single_staging_table(
    spark, database, tmp_path, monkeypatch
):
    original_create = database._create
    create_calls = []
    monkeypatch.setattr(
        database,
        "_create",
        lambda *args: (create_calls.append(args[-1]), original_create(*args)),
    )
    for offset in range(3):
        append_file(
            tmp_path / "log", records([message({"event_time": START, **LOGIN})], offset)
        )
    stream = FileLog(str(tmp_path / "log"), max_files_per_batch=1).stream(spark)
    with database.reusing_stages():
        job = totals_job(
            stream, [LOGIN_COUNTS], str(tmp_path / "out"), database=database
        ).catch_up()
    assert_same_rows(job.result(), [(START.date(), 3, 0)])
    assert (
        len(create_calls) == 2
        and not database.has_table("t_stage_%")
        and not database.has_table(DETAIL_TABLE)
    )


@pytest.mark.parametrize(
    "name",
    [
        "event_count_day_backfill",
        "login_signup_day_backfill",
        "detail_compaction",
        "change_feed_merge",
        "group_lines_load",
        "offset_store_replace",
        "offset_keeper_job",
        "lost_batch_repair",
    ],
)
def test_rerun_into_same_directory_is_idempotent(spark, odd_dir, tmp_path, name):
    query = discover_queries()[name]
    first_run_rows = collect_rows(query(spark, odd_dir, str(tmp_path)))
    assert_same_rows(query(spark, odd_dir, str(tmp_path)), first_run_rows)


def test_detail_compaction_writes_one_file_per_small_date_partition(
    spark, odd_dir, tmp_path
):
    table = discover_queries()["detail_compaction"](spark, odd_dir, str(tmp_path))
    assert len(table.inputFiles()) == table.select("event_date").distinct().count()


def test_merge_quarantines_existing_rows_with_null_id(spark, odd_dir, tmp_path):
    discover_queries()["change_feed_merge"](spark, odd_dir, str(tmp_path))
    expected = query_duckdb(odd_dir, "SELECT * FROM event_history WHERE id IS NULL")
    assert expected
    assert_same_rows(spark.read.parquet(f"{tmp_path}/t_event_without_id"), expected)


def test_export_overwrites_only_its_run_date(spark, tmp_path):
    def export(run_date, *lines):
        return archive_lines(
            create_local_dataframe(spark, zip(lines), "line_text string"),
            str(tmp_path),
            run_date,
        )

    earlier_export = export(date(2020, 1, 1), "kept")
    export(None, "replaced")
    lines = ["\ufeffa", "", "", "\ufeff", " a\x01\\N\x01\x01"]
    assert_same_rows(
        export(None, *lines), [(date.today().isoformat(), line) for line in lines]
    )
    assert_same_rows(earlier_export, [("2020-01-01", "kept")])


def test_export_run_date_defaults_to_today(spark, odd_dir):
    assert {row.folder_name for row in dated_text_export(spark, odd_dir).collect()} == {
        date.today().isoformat()
    }


def test_repair_recovers_lost_events_even_with_null_event_time(spark, tmp_path):
    events = [
        {"id": "read"},
        {"id": "lost"},
        {"id": "lost too", "event_time": START},
        {"id": "read"},
        {"id": "unread"},
    ]
    commits = [(1, "g", "t", 0, 0, 1, START), (2, "g", "t", 0, 3, 4, START)]
    write_tables(
        tmp_path, event_messages=records(map(message, events)), offset_commits=commits
    )
    corrections = discover_queries()["lost_batch_repair"](
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert_same_rows(corrections, [("g", START.date(), None, None, 1, 0, 1)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/t_lost_event"),
        [["g", *event_row(e)] for e in events[1:3]],
    )


def test_restatement_overwrites_only_affected_date_partitions(spark, tmp_path):
    history = events_frame(
        spark, [{"event_time": at(days=day), "device_id": "d"} for day in (0, 1)]
    )
    late_records = records_frame(
        spark,
        [message({"event_time": at(days=day), "device_id": "d"}) for day in (1, 2)],
    )
    unchanged_file, replaced_file = sorted(
        build_daily_figures(history, str(tmp_path)).inputFiles()
    )
    for _ in range(2):
        table = restate_daily_figures(history, late_records, str(tmp_path))
        assert_same_rows(
            table.drop("event_date"),
            [(1, 0, 1, "kept"), (2, 1, 1, "restated"), (1, 1, 1, "new")],
        )
    assert (
        unchanged_file in table.inputFiles() and replaced_file not in table.inputFiles()
    )
