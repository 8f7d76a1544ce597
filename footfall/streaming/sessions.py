"""Streaming sessionization that lets late events extend and merge user sessions.

Spark's ``session_window`` either drops events behind the watermark or re-emits all sessions in every
batch. This job uses the session table as its state, and each batch rewrites only the affected sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from footfall.functions.events import is_non_empty, has_event_time
from footfall.operators.decode import decode_first
from footfall.operators.joins import join_lookup
from footfall.operators.sessions import SESSION_GAP, build_partial_sessions, merge_spans
from footfall.sinks.ledger import sum_by_key
from footfall.sinks.live_tables import KeyedTable, partition_by_date
from footfall.sources.tables import stream_messages
from footfall.streaming.history import read_nearby_entries, hour_index
from footfall.streaming.runner import (
    Batch,
    StreamJob,
    cached,
    checkpoint_folder,
    job_folder,
)

SESSION_TABLE = "t_user_session"
SESSION_SCHEMA = "event_subject string, session_start timestamp_ntz, session_end timestamp_ntz, events bigint"


def sessions_job(
    records: DataFrame, output_dir: str | None = None, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Build a job that maintains one row per user session, including open sessions."""
    spark = records.sparkSession
    output_dir = job_folder(records, output_dir, SESSION_TABLE)
    partitioning = partition_by_date("session_start")
    index = hour_index("session_start", "session_end")
    table = KeyedTable(
        spark,
        output_dir,
        SESSION_TABLE,
        SESSION_SCHEMA,
        _merge_session_entries,
        partitioning,
        shrinks=True,
        index=index,
    )

    def write_batch(batch: Batch) -> None:
        with cached(build_partial_sessions(batch.rows, "event_subject", gap)) as spans:
            affected_sessions = _merge_session_entries(
                _filter_nearby_sessions(
                    read_nearby_entries(table, batch.number, spans, gap), spans, gap
                )
            )
            merged_sessions = merge_spans(
                spans.unionByName(affected_sessions), "event_subject", gap
            )
            retractions = affected_sessions.withColumn("events", -col("events"))
            table.write(
                _merge_session_entries(merged_sessions.unionByName(retractions)),
                batch.number,
            )

    fields = ["event_subject", "event_time"]
    events = (
        decode_first(records, fields)
        .filter(has_event_time() & is_non_empty("event_subject"))
        .select(*fields)
    )
    return StreamJob(
        events,
        write_batch,
        {SESSION_TABLE: table},
        checkpoint_folder(output_dir, SESSION_TABLE),
    )


def _merge_session_entries(entries: DataFrame) -> DataFrame:
    """Sum event counts per session and drop superseded sessions, whose retractions (negated counts) net to zero."""
    return sum_by_key(["event_subject", "session_start", "session_end"])(
        entries
    ).filter(col("events") != 0)


def _filter_nearby_sessions(
    entries: DataFrame, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the entries of sessions within ``gap`` of the time range covered by their user's new ``spans``."""
    user_bounds = spans.groupBy("event_subject").agg(
        (F.min("session_start") - lit(gap)).alias("earliest"),
        (F.max("session_end") + lit(gap)).alias("latest"),
    )
    overlaps_bounds = (col("session_end") >= col("earliest")) & (
        col("session_start") <= col("latest")
    )
    return (
        join_lookup(entries, user_bounds, ["event_subject"])
        .filter(overlaps_bounds)
        .select(*entries.columns)
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the event stream by user. More than 30 minutes of inactivity starts a new session."""
    return (
        sessions_job(stream_messages(spark, data_dir), output_dir).catch_up().result()
    )
