"""End-to-end CLI tests, from arguments to output tables."""

import signal
import time

import pytest

from footfall.cli import TABLE_STREAMS, main
from footfall.operators.totals import EVENT_COUNTS, LOGIN_COUNTS
from footfall.sinks.ledger import Ledger
from footfall.sinks.offset_store import FolderOffsetStore
from footfall.streaming.runner import StreamJob
from tests.compare import assert_same_rows
from tests.samples import (
    LOGIN,
    START,
    append_file,
    event_row,
    message,
    records,
    write_tables,
)

EVENT = {"event_time": START, "event_theme": "account", "extend1": "e", **LOGIN}
EXPECTED_COUNTS = [(START.date(), "account", "ztxx_dl", 2)]


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Return a function that runs a CLI command, with ``~`` expanded to ``tmp_path``, and returns its stdout."""
    append_file(tmp_path / "log", records([message(EVENT), "ping", message(EVENT)]))
    monkeypatch.setattr("footfall.cli.session", lambda name: spark)

    def run_command(line, *extra_args):
        main([*line.replace("~", str(tmp_path)).split(), *extra_args])
        return capsys.readouterr().out

    return run_command


def test_event_job_reads_table_options_from_argument_file(spark, run, tmp_path):
    (tmp_path / "job.args").write_text(
        f"--log={tmp_path}/log\n--output={tmp_path}/out\n--detail-table=detail"
    )
    assert "login_on_num" in run("event-job @~/job.args --catch-up --show")
    assert spark.read.parquet(f"{tmp_path}/out/detail").count() == 2
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/{EVENT_COUNTS.name}").select(
            *EVENT_COUNTS.columns
        ),
        EXPECTED_COUNTS,
    )


def test_offsets_can_be_set_consumed_from_and_listed(spark, run, tmp_path):
    for group, command in (
        ("a", "offset-keeper"),
        ("b", "offset-counts"),
        ("c", "deliver --reset earliest"),
    ):
        run(f"offsets --store ~/store --group {group} --set t:0=0")
        run(
            f"{command} --log ~/log --store ~/store --group {group} --output ~/out --catch-up"
        )
        assert FolderOffsetStore(spark, f"{tmp_path}/store").load(group) == {
            ("t", 0): 3
        }
    assert run("offsets --store ~/store --group a") == "t:0=3\n"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/{EVENT_COUNTS.name}").select(
            *EVENT_COUNTS.columns
        ),
        EXPECTED_COUNTS,
    )


def test_streaming_table_is_readable_as_plain_parquet(spark, run, tmp_path):
    for offset in (3, 4):
        append_file(tmp_path / "log", records(["ping"], offset))
        run("stream words --log ~/log --output ~/out --catch-up")
    word_counts_df = spark.read.parquet(f"{tmp_path}/out/t_word_count").drop("stretch")
    assert_same_rows(word_counts_df.filter("word = 'ping'"), [(START, "ping", 3)])


def test_streams_selected_total_and_custom_sql_to_tables(spark, run, tmp_path):
    run("totals --only logins --log ~/log --output ~/out --catch-up")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/{LOGIN_COUNTS.name}"),
        [(2, 0, START.date())],
    )
    assert not (tmp_path / "out" / EVENT_COUNTS.name).exists()
    add_args = (
        "--add",
        "themes",
        "event_theme",
        "select event_theme, count(*) events from event group by 1;",
    )
    run(
        "stream-sql --log ~/log --output ~/out --catch-up --append ids",
        "select event_id from event",
        *add_args,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/ids").select("event_id"), [("ztxx_dl",)] * 2
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/themes").select("event_theme", "events"),
        [("account", 2)],
    )


def test_sigterm_stops_job_after_current_batch(spark, run, tmp_path, monkeypatch):
    handlers, original_write = {}, Ledger.write

    def write_after_signal(*args):
        handlers[signal.SIGTERM]()
        time.sleep(0.5)
        return original_write(*args)

    monkeypatch.setattr(signal, "signal", handlers.__setitem__)
    monkeypatch.setattr(Ledger, "write", write_after_signal)
    run("event-job --log ~/log --output ~/out --interval 0.2")
    assert not spark.streams.active
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/t_event_quarantine").select("record_value"),
        [("ping",)],
    )


def test_streams_have_unique_tables_and_checkpoints(spark, run, tmp_path):
    stream_df = spark.readStream.schema(
        spark.read.parquet(f"{tmp_path}/log").schema
    ).parquet(f"{tmp_path}/log")
    jobs = [
        make_job(stream_df, f"{tmp_path}/out") for make_job in TABLE_STREAMS.values()
    ]
    names = [
        name
        for job in jobs
        if isinstance(job, StreamJob)
        for name in (job.checkpoint_dir, *job.tables)
    ]
    assert len(names) == len(set(names))


def test_text_directories_are_joined_and_archived(spark, run, tmp_path):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "part-0").write_text("\x01".join(["202401", "art", *"frtge"]))
    assert "|202401    |art    |" in run("group-join ~/text ~/text --college art")
    assert (
        run("export-text ~/text --output ~/archive --date 2024-05-10")
        == f"{tmp_path}/archive/2024-05-10\n"
    )
    assert spark.read.text(f"{tmp_path}/archive/2024-05-10").count() == 1


def test_team_counts_attributes_events_using_members_file(spark, run, tmp_path):
    (tmp_path / "members").write_text("\x01".join(["202403", "art", *"frtge"]))
    run("team-counts --log ~/log --members ~/members --output ~/out --catch-up")
    counts_df = spark.read.parquet(f"{tmp_path}/out/t_team_event_count")
    assert_same_rows(counts_df, [("art", "r", "t", 2, START.date())])


def test_runs_named_queries_with_settings_and_ad_hoc_sql(spark, run, tmp_path):
    history = [event_row({**EVENT, "event_target": target}) for target in "aab"]
    write_tables(
        tmp_path, event_history=history, event_messages=records([message(EVENT)] * 2)
    )
    run("query top_targets_day --data ~ --output ~/out --set places=1")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/top_targets_day").select("event_target"),
        [("a",)],
    )
    statement = "select to_date(event_time) day, event_theme, event_id, count(1) events from event group by all"
    run("sql --data ~ --output ~/out", statement)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/sql_result"), EXPECTED_COUNTS)
    assert "top_targets_day (places=10): The ten most clicked" in run("list")


@pytest.mark.parametrize(
    "line",
    [
        "event-job --kafka broker.example:9092 --output ~/out",
        "query top_targets_day --data ~ --set unknown=1",
        "offsets --group g",
        "offset-keeper --log ~/log --output ~/out --max-files 1",
        "stream-sql --log ~/log --output ~/out",
    ],
)
def test_rejects_missing_or_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
