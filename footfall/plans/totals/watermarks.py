"""Estimate how many late events a streaming query would drop at different watermark delays."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, lit, struct, when

from footfall.functions.events import has_event_time
from footfall.functions.times import floor_time
from footfall.operators.decode import decode_first
from footfall.operators.joins import join_lookup
from footfall.operators.ordered import RunningAggregate, with_running_aggregates
from footfall.sources.tables import read_messages
from footfall.storage import checkpoint_dataframe

DELAY_MINUTES = (1, 10, 60, 6 * 60, 24 * 60, 7 * 24 * 60)


def compute_watermark_losses(
    records_df: DataFrame, batch_interval: timedelta, delay_minutes: Sequence[int]
) -> DataFrame:
    """Count events arriving at or behind the watermark, per topic and delay, batching by record time.

    The watermark is the maximum event time of previous batches minus the delay. A single client with
    a fast clock can advance it past all other events, as ``lost_if_clocks_trusted`` shows. For
    ``lost_events``, each event time is capped at its batch start when advancing the watermark.
    """
    batch_keys = ["topic", "batch_start"]
    event_time = col("event_time")
    arrivals_df = checkpoint_dataframe(
        decode_first(records_df, ["event_time"])
        .filter(has_event_time())
        .groupBy(
            "topic",
            floor_time(col("record_time"), batch_interval).alias("batch_start"),
            event_time,
        )
        .count()
    )
    max_event_times_df = with_running_aggregates(
        arrivals_df.groupBy(*batch_keys).agg(F.max(event_time).alias("latest")),
        ["topic"],
        ["batch_start"],
        col("batch_start").cast("date"),
        trusted=RunningAggregate(F.max, col("latest"), inclusive=False),
        capped=RunningAggregate(F.max, least("latest", "batch_start"), inclusive=False),
    )

    def build_loss_metrics(minutes: int) -> Column:
        def count_late_events(max_time_col: str) -> Column:
            return F.sum(
                when(
                    event_time <= col(max_time_col) - lit(timedelta(minutes=minutes)),
                    col("count"),
                ).otherwise(0)
            )

        loss_counts = count_late_events("capped").alias(
            "lost_events"
        ), count_late_events("trusted").alias("lost_if_clocks_trusted")
        return struct(
            lit(minutes).alias("delay_minutes"),
            F.sum("count").alias("events"),
            *loss_counts
        )

    return (
        join_lookup(arrivals_df, max_event_times_df, batch_keys)
        .groupBy("topic")
        .agg(array(*map(build_loss_metrics, delay_minutes)).alias("losses"))
        .select("topic", inline("losses"))
        .withColumn("lost_share", col("lost_events") / col("events"))
    )


def watermark_loss_profile(
    spark: SparkSession,
    data_dir: str,
    batch_seconds: int = 3,
    delay_minutes: Sequence[int] = DELAY_MINUTES,
) -> DataFrame:
    """Estimate dropped events for delays from a minute to a week, to help choose a watermark for bounding state."""
    return compute_watermark_losses(
        read_messages(spark, data_dir), timedelta(seconds=batch_seconds), delay_minutes
    )
