"""Sessionization: split each key's events wherever inactivity exceeds the session gap.

Events are first pre-aggregated to one span per key and gap-sized time bucket, since events in the same
bucket always share a session. That step uses map-side aggregation, so the per-key window sees at most
one row per bucket regardless of how many events the key has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from footfall.functions.times import period_index
from footfall.operators.ordered import split_skewed_blocks, with_next

SESSION_GAP = timedelta(minutes=30)


def build_partial_sessions(
    events: DataFrame, key: str, gap: timedelta, measures: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate per ``key`` and time bucket into ``session_start``, ``session_end``, ``events`` and ``measures``."""
    return (
        events.groupBy(key, period_index(col("event_time"), gap).alias("_period"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("events"),
            *measures,
        )
        .drop("_period")
    )


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, measures: Sequence[Column] = ()
) -> DataFrame:
    """Merge a key's spans that overlap or are at most ``gap`` apart; ``measures`` aggregate any extra columns."""
    key_window = Window.partitionBy(key).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", col("session_start") > max_previous_end + lit(gap))
        .withColumn("_session", count_if("_opens").over(key_window))
        .groupBy(key, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            *measures,
        )
        .drop("_session")
    )


def with_next_in_session(
    events: DataFrame,
    key: str,
    tie_breakers: Sequence[str],
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Pair each event with the ``next`` in its session (null for the last), ordered by time and ``tie_breakers``.

    The result has ``key``, the sort columns, ``next`` as a struct of the sort columns, and the number of
    ``events`` that the row represents. A skewed block is split into parts, where duplicate events are
    collapsed to a count before sorting: one copy is paired with the next distinct event, and the rest
    with an identical event. All other rows are shuffled once.
    """
    order_by = ["event_time", *tie_breakers]
    period = period_index(col("event_time"), gap)
    part = col("part")
    rows = split_skewed_blocks(events.select(key, *order_by), [key], order_by, period)
    skewed_counts = (
        rows.filter(part.isNotNull())
        .groupBy(*rows.columns)
        .agg(count("*").alias("copies"))
    )
    counted = skewed_counts.union(
        rows.filter(part.isNull()).withColumn("copies", lit(1))
    )
    paired = with_next(counted, [key], order_by, struct(period.alias("period"), part))
    in_session = col("next.event_time") <= col("event_time") + lit(gap)
    successors = array(
        struct(when(in_session, col("next")).alias("next"), lit(1).alias("events")),
        struct(struct(*order_by).alias("next"), (col("copies") - 1).alias("events")),
    )
    return paired.select(key, *order_by, inline(successors)).filter(col("events") > 0)
