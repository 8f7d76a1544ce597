"""The event job: load CDC messages into the detail table and the two daily totals tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from footfall.functions.events import event_date
from footfall.operators.decode import (
    filter_accepted,
    classify_records,
    decode_first,
    filter_rejected,
)
from footfall.operators.totals import (
    DETAIL_TABLE,
    EVENT_COUNTS,
    LOGIN_COUNTS,
    RunningTotals,
    reconcile_daily_totals,
)
from footfall.schemas import EVENT_FIELDS, RECORD_SCHEMA, event_schema
from footfall.sinks.database import Database
from footfall.sinks.event_tables import carry_over_totals, deliver_events, totals_table
from footfall.sinks.live_tables import AppendOnlyTable, partition_by_date
from footfall.sources.tables import read_table, stream_messages
from footfall.streaming.runner import (
    Batch,
    StreamJob,
    cached,
    checkpoint_folder,
    job_folder,
    write_concurrently,
)

QUARANTINE_TABLE = "t_event_quarantine"
QUARANTINE_SCHEMA = f"{RECORD_SCHEMA}, reason string"


def event_job(
    records: DataFrame,
    output_dir: str | None = None,
    totals: Sequence[RunningTotals] = (EVENT_COUNTS, LOGIN_COUNTS),
    detail_table: str = DETAIL_TABLE,
    database: Database | None = None,
    show: bool = False,
) -> StreamJob:
    """Decode each batch once, append its events to the detail table and add them to the ``totals``.

    These tables are written to ``database`` if given, otherwise to ``output_dir``. Rejected records
    go to a quarantine table in ``output_dir``. A failed write fails the job; on restart, it
    completes the same batch without repeating the writes that succeeded. ``show`` prints
    the first rows that each batch adds.
    """
    spark = records.sparkSession
    output_dir = job_folder(records, output_dir, "event-job")
    tables = {}
    if database is None:
        tables[detail_table] = AppendOnlyTable(
            spark,
            output_dir,
            detail_table,
            event_schema(),
            partition_by_date("event_time"),
        )
        for total in totals:
            tables[total.name] = totals_table(spark, output_dir, total)
    by_record_date = partition_by_date("record_time", "record_date")
    tables[QUARANTINE_TABLE] = AppendOnlyTable(
        spark, output_dir, QUARANTINE_TABLE, QUARANTINE_SCHEMA, by_record_date
    )

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as decoded:
            events = filter_accepted(decoded).select(*EVENT_FIELDS)
            entries = {tables[QUARANTINE_TABLE]: filter_rejected(decoded)}
            if show:
                for df in (events, *(total.of(events) for total in totals)):
                    df.show()
            if database is None:
                entries |= {tables[detail_table]: events} | {
                    tables[total.name]: total.of(events) for total in totals
                }
            else:
                deliver_events(database, events, batch.key, totals, detail_table)
            write_concurrently(batch, entries)

    # Only the quarantine table needs the raw payload, so cache it only for rejected records.
    rejected_payload = when(col("reason").isNotNull(), col("record_value"))
    stream = classify_records(records).withColumn("record_value", rejected_payload)
    return StreamJob(
        stream, write_batch, tables, checkpoint_folder(output_dir, detail_table)
    )


def totals_job(
    records: DataFrame,
    totals: Sequence[RunningTotals] = (EVENT_COUNTS, LOGIN_COUNTS),
    output_dir: str | None = None,
    initial_totals: Mapping[str, DataFrame] | None = None,
    database: Database | None = None,
) -> StreamJob:
    """Maintain only the totals tables, in ``database`` if given, otherwise in ``output_dir``.

    A new table is seeded from its entry in ``initial_totals``, with columns matched by position.
    """
    spark, output_dir, initial_totals = (
        records.sparkSession,
        job_folder(records, output_dir, "totals"),
        initial_totals or {},
    )
    tables = (
        {}
        if database
        else {total.name: totals_table(spark, output_dir, total) for total in totals}
    )
    for total in (total for total in totals if total.name in initial_totals):
        if database:
            carry_over_totals(database, total, initial_totals[total.name])
        else:
            tables[total.name].seed(initial_totals[total.name].toDF(*total.columns))

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as events:
            if database:
                deliver_events(database, events, batch.key, totals, detail_table=None)
            else:
                write_concurrently(
                    batch, {tables[total.name]: total.of(events) for total in totals}
                )

    fields = sorted({field for total in totals for field in total.fields})
    checkpoint_dir = checkpoint_folder(
        output_dir, "-".join(sorted(total.name for total in totals))
    )
    read_result = database and (lambda: database.read(totals[0].name))
    stream = decode_first(records, fields).select(*fields)
    return StreamJob(
        stream, write_batch, tables, checkpoint_dir, read_result=read_result
    )


def realtime_event_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full event job over the message log and return a daily summary of its three tables."""
    tables = event_job(stream_messages(spark, data_dir), output_dir).catch_up().tables
    detail_counts = (
        tables[DETAIL_TABLE]
        .read()
        .groupBy(event_date())
        .agg(count("*").alias("detail_rows"))
    )
    return reconcile_daily_totals(
        detail_counts,
        tables[EVENT_COUNTS.name].read(),
        tables[LOGIN_COUNTS.name].read(),
    )


def stream_event_detail_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append every streamed event, with all its fields, to the detail table and return that table."""
    return (
        event_job(stream_messages(spark, data_dir), output_dir, totals=())
        .catch_up()
        .result()
    )


def stream_event_count_day_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add streamed events to the stored counts per day, theme and event type, and return the totals."""
    records = stream_messages(spark, data_dir)
    initial_totals = {
        EVENT_COUNTS.name: read_table(spark, data_dir, "stored_event_counts")
    }
    return (
        totals_job(records, [EVENT_COUNTS], output_dir, initial_totals)
        .catch_up()
        .result()
    )


def stream_login_signup_day_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add streamed logins and sign-ups to the stored daily counts, and return the totals."""
    records = stream_messages(spark, data_dir)
    initial_totals = {
        LOGIN_COUNTS.name: read_table(spark, data_dir, "stored_login_counts")
    }
    return (
        totals_job(records, [LOGIN_COUNTS], output_dir, initial_totals)
        .catch_up()
        .result()
    )
