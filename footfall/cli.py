"""Run footfall jobs. Arguments can also be read from a file, one per line: @job.args."""

import argparse
import dataclasses
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.catalog import discover_queries, describe_job, parse_settings
from footfall.operators.decode import decode_first
from footfall.operators.totals import DETAIL_TABLE, EVENT_COUNTS, LOGIN_COUNTS
from footfall.plans.detail.erasure import write_erased_detail
from footfall.plans.teams.join import DEFAULT_COLLEGE, join_group_folders
from footfall.sinks.database import Database
from footfall.sinks.files import replace_table, write_dated_text
from footfall.sinks.offset_store import (
    DatabaseOffsetStore,
    FolderOffsetStore,
    OffsetStore,
)
from footfall.sources.logs import FileLog, KafkaLog, RecordLog
from footfall.sources.text import read_lines
from footfall.sources.views import register_views
from footfall.streaming import (
    accounts,
    archive,
    audit,
    counts,
    devices,
    distinct,
    mirror,
    sessions,
)
from footfall.streaming.consumer import MAX_BATCH_BYTES, OFFSET_RESET_POLICIES
from footfall.streaming.event_job import event_job, totals_job
from footfall.streaming.offset_jobs import (
    EVENT_GROUP,
    OFFSET_TRACKER_GROUP,
    REPORT_GROUP,
    counting_job,
    delivery_job,
    keeper_job,
)
from footfall.streaming.runner import StreamJob, TriggeredStream, stop_gracefully
from footfall.streaming.sql_job import Statement, sql_job

TOTALS = {"events": EVENT_COUNTS, "logins": LOGIN_COUNTS}

# Streaming jobs that only require the input records and an output directory.
TABLE_STREAMS = {
    "alerts": accounts.alerts_job,
    "audit": audit.audit_job,
    "daily-users": distinct.daily_users_job,
    "device-state": devices.device_state_job,
    "event-archive": archive.event_archive_job,
    "log-archive": archive.log_archive_job,
    "mirror": mirror.mirror_job,
    "sessions": sessions.sessions_job,
    "signup-logins": accounts.matches_job,
    "theme-windows": counts.sliding_counts_job,
    "unique-counts": distinct.unique_counts_job,
    "words": counts.word_count_job,
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    if args.command == "list":
        _list()
    else:
        args.run(session(f"footfall {args.command}"), args)


def session(app_name: str) -> SparkSession:
    """Get or create the session configured by ``spark-submit``.

    Call-site capture is disabled because it would slow down every batch.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    ).getOrCreate()


def _list() -> None:
    """list the queries and streaming jobs with their settings"""
    for kind, jobs in (("query", discover_queries()), ("stream", TABLE_STREAMS)):
        for name, job in sorted(jobs.items()):
            print(f"{kind} {name}{describe_job(job)}")


def _event_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """stream CDC messages into the detail table and both daily totals tables"""
    totals = (
        dataclasses.replace(EVENT_COUNTS, name=args.count_table),
        dataclasses.replace(LOGIN_COUNTS, name=args.login_table),
    )
    with _database(spark) as database:
        _run_stream_job(
            event_job(
                _create_record_log(args).stream(spark),
                args.output,
                totals,
                args.detail_table,
                database,
                args.show,
            ),
            args,
        )


def _totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """maintain one or both daily totals tables without writing the detail table"""
    totals = [TOTALS[args.only]] if args.only else list(TOTALS.values())
    with _database(spark) as database:
        _run_stream_job(
            totals_job(
                _create_record_log(args).stream(spark),
                totals,
                args.output,
                database=database,
            ),
            args,
        )


def _stream_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """run SQL statements on each micro-batch, exposed as the view 'event', and write the results to tables"""
    statements = [Statement(table, sql) for table, sql in args.append]
    statements += [
        Statement(table, sql, keys.split(",")) for table, keys, sql in args.add
    ]
    if not statements:
        raise SystemExit("give a statement with --append or --add")
    _run_stream_job(
        sql_job(_create_record_log(args).stream(spark), statements, args.output), args
    )


def _offset_keeper(spark: SparkSession, args: argparse.Namespace) -> None:
    """consume a topic from the stored offsets and commit the new offsets"""
    _run_consumer(spark, args, keeper_job, show=args.show)


def _offset_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """maintain daily event counts consistent with the stored offsets"""
    _run_consumer(spark, args, counting_job)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """append records to a table starting from a consumer group's stored offsets, e.g. after an outage"""
    _run_consumer(spark, args, delivery_job)


def _team_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """maintain daily consultation event counts per advisory team"""
    events = decode_first(
        _create_record_log(args).stream(spark), ["event_time", "extend1"]
    )
    _run_stream_job(
        counts.team_counts_job(
            events, lambda: read_lines(spark, args.members), args.output
        ),
        args,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """run one of the other streaming jobs by name"""
    job_factory = TABLE_STREAMS[args.name]
    _run_stream_job(
        job_factory(
            _create_record_log(args).stream(spark),
            args.output,
            **_parse_job_settings(job_factory, args),
        ),
        args,
    )


def _offsets(spark: SparkSession, args: argparse.Namespace) -> None:
    """list a consumer group's stored offsets after applying any --set updates"""
    with _open_offset_store(spark, args) as store:
        if args.set:
            store.save(args.group, dict(args.set))
        for (topic, partition), offset in sorted(store.load(args.group).items()):
            print(f"{topic}:{partition}={offset}")


def _group_join(spark: SparkSession, args: argparse.Namespace) -> None:
    """left-join one college's group status to the member detail"""
    _write_or_show(
        join_group_folders(spark, args.status_folder, args.detail_folder, args.college),
        args,
        "group_join",
    )


def _export_text(spark: SparkSession, args: argparse.Namespace) -> None:
    """archive the lines from a directory of text files to a dated directory"""
    print(write_dated_text(read_lines(spark, args.folder), args.output, args.date))


def _erase_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """write a new version of a detail table without the requested users; the old version must be removed separately"""
    detail = spark.read.parquet(args.detail)
    requests = spark.read.parquet(args.requests)
    print(write_erased_detail(detail, requests, args.output, args.partition_by))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a named query on the tables in a data directory"""
    query = discover_queries()[args.name]
    settings = _parse_job_settings(query, args)
    if "output_dir" in inspect.signature(query).parameters:
        settings["output_dir"] = args.output
    _write_or_show(query(spark, args.data, **settings), args, args.name)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """run Spark SQL on the tables in a data directory and the views event, group_status and group_detail"""
    register_views(spark, args.data)
    _write_or_show(spark.sql(args.statement), args, "sql_result")


def _parse_job_settings(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    try:
        return parse_settings(job, args.set)
    except ValueError as error:
        raise SystemExit(f"--set: {error}") from error


def _parse_partition_offset(text: str) -> tuple[tuple[str, int], int]:
    topic_partition, offset = text.rsplit("=", 1)
    topic, partition = topic_partition.rsplit(":", 1)
    return (topic, int(partition)), int(offset)


def _create_record_log(args: argparse.Namespace) -> RecordLog:
    if args.kafka:
        if not args.topic:
            raise SystemExit("--kafka needs --topic")
        options = dict(option.split("=", 1) for option in args.kafka_option)
        return KafkaLog(args.kafka, args.topic, args.max_records, options)
    return FileLog(
        args.log, args.topic, args.max_files, args.in_offset_order, args.max_file_bytes
    )


def _database(spark: SparkSession) -> AbstractContextManager[Database | None]:
    database = Database.from_settings(spark)
    return database.reusing_stages() if database else nullcontext()


@contextmanager
def _open_offset_store(
    spark: SparkSession, args: argparse.Namespace
) -> Iterator[OffsetStore]:
    with nullcontext() if args.store else _database(spark) as database:
        if not (database or args.store or args.output):
            raise SystemExit(
                "name the offset store with --store or the database settings"
            )
        yield (
            DatabaseOffsetStore(database)
            if database
            else FolderOffsetStore(spark, args.store or args.output)
        )


def _run_consumer(
    spark: SparkSession,
    args: argparse.Namespace,
    job_factory: Callable[..., StreamJob],
    **options,
) -> None:
    if args.max_files and not args.in_offset_order:
        raise SystemExit(
            "--max-files needs --in-offset-order here; otherwise bound the batches with --batch-bytes"
        )
    settings = {"reset": args.reset, "max_batch_bytes": args.batch_bytes}
    with _open_offset_store(spark, args) as store:
        _run_stream_job(
            job_factory(
                _create_record_log(args),
                store,
                args.group,
                args.output,
                **options,
                **settings,
            ),
            args,
        )


def _run_stream_job(job: TriggeredStream, args: argparse.Namespace) -> None:
    """Run a streaming job until it is stopped or, with ``--catch-up``, until the backlog is processed."""
    if args.interval:
        job = dataclasses.replace(job, interval=timedelta(seconds=args.interval))
    if args.catch_up:
        job.catch_up()
    else:
        _run_until_stopped(job)
    if isinstance(job, StreamJob):
        job.publish()


def _run_until_stopped(job: TriggeredStream) -> None:
    """Run the stream until it fails, or stop it after the current micro-batch on SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    query = job.start()
    while not query.awaitTermination(1):
        if stop_requested.is_set():
            stop_gracefully(query)


def _write_or_show(df: DataFrame, args: argparse.Namespace, table_name: str) -> None:
    if args.output:
        replace_table(df, args.output, table_name)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "footfall", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    stream_parent = _build_stream_parser()
    result_parent = _build_result_parser()

    event_parser = add_command("event-job", _event_job, stream_parent)
    event_parser.add_argument("--detail-table", default=DETAIL_TABLE)
    event_parser.add_argument("--count-table", default=EVENT_COUNTS.name)
    event_parser.add_argument("--login-table", default=LOGIN_COUNTS.name)
    add_command("totals", _totals, stream_parent).add_argument("--only", choices=TOTALS)
    add_argument = add_command("stream-sql", _stream_sql, stream_parent).add_argument
    add_argument(
        "--append",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "SQL"),
        help="append the rows",
    )
    add_argument(
        "--add",
        nargs=3,
        action="append",
        default=[],
        metavar=("TABLE", "KEY,KEY", "SQL"),
        help="add the rows up by key",
    )
    tracker_parser = add_command("offset-keeper", _offset_keeper, stream_parent)
    counts_parser = add_command("offset-counts", _offset_counts, stream_parent)
    deliver_parser = add_command("deliver", _deliver, stream_parent)
    for subparser, group in (
        (tracker_parser, OFFSET_TRACKER_GROUP),
        (counts_parser, EVENT_GROUP),
        (deliver_parser, REPORT_GROUP),
    ):
        subparser.add_argument(
            "--reset",
            choices=OFFSET_RESET_POLICIES,
            help="rule for positions that the log does not have",
        )
        subparser.add_argument(
            "--batch-bytes",
            type=int,
            default=MAX_BATCH_BYTES,
            help="bytes of values per batch",
        )
        subparser.add_argument(
            "--group", default=group, help="consumer group (default: %(default)s)"
        )
        subparser.add_argument(
            "--store",
            help="folder of the offset store (default: the database, else --output)",
        )
    for subparser in (event_parser, tracker_parser):
        subparser.add_argument(
            "--show", action="store_true", help="print the first rows of each batch"
        )
    teams_parser = add_command("team-counts", _team_counts, stream_parent)
    teams_parser.add_argument(
        "--members", required=True, help="warehouse text folder of the member detail"
    )
    stream_parser = add_command("stream", _stream, stream_parent)
    stream_parser.add_argument("name", choices=TABLE_STREAMS)
    offsets_parser = add_command("offsets", _offsets)
    offsets_parser.set_defaults(output=None)
    offsets_parser.add_argument("--group", required=True)
    offsets_parser.add_argument(
        "--store", help="folder of the offset store (default: the database)"
    )
    offsets_parser.add_argument(
        "--set",
        type=_parse_partition_offset,
        action="append",
        metavar="TOPIC:PARTITION=OFFSET",
    )

    join_parser = add_command("group-join", _group_join, result_parent)
    join_parser.add_argument("status_folder")
    join_parser.add_argument("detail_folder")
    join_parser.add_argument("--college", default=DEFAULT_COLLEGE)
    export_parser = add_command("export-text", _export_text)
    export_parser.add_argument("folder")
    export_parser.add_argument(
        "--output", required=True, help="folder that holds the dated folders"
    )
    export_parser.add_argument(
        "--date", type=date.fromisoformat, help="yyyy-MM-dd (default: today)"
    )
    erase_parser = add_command("erase-users", _erase_users)
    erase_parser.add_argument(
        "--detail", required=True, help="Parquet folder of the detail table"
    )
    erase_parser.add_argument(
        "--requests", required=True, help="Parquet table with the column event_subject"
    )
    erase_parser.add_argument(
        "--output", required=True, help="folder that holds the versions of the table"
    )
    erase_parser.add_argument(
        "--partition-by",
        action="append",
        default=[],
        metavar="COLUMN",
        help="may be repeated",
    )

    query_parser = add_command("query", _query, result_parent)
    sql_parser = add_command("sql", _sql, result_parent)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="see the list command",
    )
    sql_parser.add_argument("statement")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--data", required=True, help="folder of the Parquet tables"
        )
    for subparser in (query_parser, stream_parser):
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a setting",
        )
    subparsers.add_parser("list", help=_list.__doc__)
    return parser


def _build_stream_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="BROKERS", help="read from these Kafka brokers"
    )
    source_group.add_argument(
        "--log", metavar="PATH", help="read from this Parquet file or folder of records"
    )
    add_argument = parser.add_argument
    add_argument(
        "--topic", action="append", default=[], help="topic to read; may be repeated"
    )
    add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="option of the Kafka source",
    )
    add_argument(
        "--max-records",
        type=int,
        default=KafkaLog.max_records_per_batch,
        help="Kafka records per batch",
    )
    add_argument(
        "--max-file-bytes",
        type=int,
        default=FileLog.max_bytes_per_batch,
        help="bytes of log files per batch",
    )
    add_argument(
        "--max-files",
        type=int,
        help="log files per batch, instead of a limit on their bytes",
    )
    add_argument(
        "--in-offset-order",
        action="store_true",
        help="the log files were written in offset order",
    )
    add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoint"
    )
    add_argument(
        "--interval",
        type=float,
        metavar="SECONDS",
        help="between batches (default: 3; keeper: 5; archives: 900)",
    )
    add_argument(
        "--catch-up", action="store_true", help="process what is waiting, then exit"
    )
    return parser


def _build_result_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", help="write the result as a Parquet table in this folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print if there is no --output"
    )
    return parser
