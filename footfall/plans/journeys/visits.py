"""Sessionization of events by device."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from footfall.functions.aggregates import most_frequent
from footfall.functions.events import is_non_empty, has_event_time, is_login
from footfall.functions.times import floor_div, period_index, start_of_period
from footfall.operators.sessions import SESSION_GAP, build_partial_sessions, merge_spans
from footfall.sources.tables import read_table

MINUTE = timedelta(minutes=1)


def visits(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per device session, with its length, first and last event types, and login count."""
    event = struct("event_time", "id", "event_id")
    partial_sessions = build_partial_sessions(
        events.filter(has_event_time() & is_non_empty("device_id")),
        "device_id",
        gap,
        [
            F.min(event).alias("first"),
            F.max(event).alias("last"),
            count_if(is_login()).alias("logins"),
        ],
    )
    aggregations = [
        F.min("first")["event_id"].alias("first_event_id"),
        F.max("last")["event_id"].alias("last_event_id"),
        F.sum("logins").alias("logins"),
    ]
    return merge_spans(partial_sessions, "device_id", gap, aggregations)


def compute_hourly_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute each hour's active session count (``visits``), peak concurrency and first minute at that peak.

    A session is active from the minute of its first event through the minute of its last. In each
    hour it overlaps, it emits +1 at its start and -1 after its end, so a running sum over at most
    61 aggregated deltas gives the hour's per-minute concurrency.
    """
    start, end = (
        period_index(col(name), MINUTE) for name in ("session_start", "session_end")
    )
    hour, delta = col("hour"), col("step")
    deltas = create_map(
        greatest(start, hour * 60), lit(1), least(end + 1, (hour + 1) * 60), lit(-1)
    )
    return (
        sessions.withColumn(
            "hour", explode(sequence(floor_div(start, 60), floor_div(end, 60)))
        )
        .select(
            start_of_period(hour * 60, MINUTE).alias("hour_start"),
            explode(deltas).alias("minute", "step"),
        )
        .groupBy("hour_start", "minute")
        .agg(F.sum(delta).alias("change"), count_if(delta > 0).alias("opened"))
        .withColumn(
            "open",
            F.sum("change").over(Window.partitionBy("hour_start").orderBy("minute")),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("opened").alias("visits"),
            F.max("open").alias("peak_visits"),
            start_of_period(most_frequent(col("minute"), col("open")), MINUTE).alias(
                "peak_minute"
            ),
        )
    )


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events; more than 30 minutes of inactivity starts a new session."""
    return visits(read_table(spark, data_dir, "event_history"))


def concurrent_visits_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent sessions per hour, for capacity planning."""
    return compute_hourly_concurrency(
        visits(read_table(spark, data_dir, "event_history"))
    )
