"""Split the log into batches: by arrival time, for a full replay, or for a replay from a given hour."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from footfall.functions.times import floor_div, floor_time
from footfall.operators.offsets import (
    offset_block,
    offset_ranges,
    value_bytes,
    with_record_counts_at_offset,
)
from footfall.operators.ordered import RunningAggregate, with_running_aggregates
from footfall.schemas import PARTITION_KEY, RECORD_KEY
from footfall.sources.tables import read_table


def compute_arrival_batches(records: DataFrame, interval: timedelta) -> DataFrame:
    """Return each partition's offset range per ``interval``, with the topic total as ``batch_records``.

    Producer clocks are skewed, but a record cannot arrive before those at lower offsets. Its arrival
    time is therefore taken to be the running maximum of the record time up to its own offset.
    """
    arrivals = with_running_aggregates(
        records.select(*RECORD_KEY, "record_time"),
        PARTITION_KEY,
        ["record_offset"],
        offset_block(),
        arrival=RunningAggregate(F.max, col("record_time")),
    )
    ranges = offset_ranges(
        arrivals, floor_time(col("arrival"), interval).alias("batch_start")
    )
    return ranges.withColumn(
        "batch_records",
        F.sum("records").over(Window.partitionBy("topic", "batch_start")),
    )


def plan_replay_batches(records: DataFrame, records_per_batch: int) -> DataFrame:
    """Split each partition into consecutive offset ranges of up to ``records_per_batch`` records, not counting gaps."""
    numbered = with_running_aggregates(
        records.select(*RECORD_KEY, value_bytes().alias("bytes")),
        PARTITION_KEY,
        ["record_offset"],
        offset_block(),
        record_no=RunningAggregate(F.sum, lit(1)),
    )
    batch_no = floor_div(col("record_no") - 1, records_per_batch).alias("batch_no")
    return offset_ranges(numbered, batch_no, value_bytes=F.sum("bytes"))


def find_rewind_offsets(records: DataFrame) -> DataFrame:
    """For each partition and hour, return the lowest offset in that hour or later and the record count to replay."""
    this_hour_or_later = Window.partitionBy(*PARTITION_KEY).orderBy(desc("hour_start"))
    hourly_offsets = (
        records.groupBy(
            *PARTITION_KEY,
            floor_time(col("record_time"), timedelta(hours=1)).alias("hour_start"),
        )
        .agg(F.min("record_offset").alias("record_offset"))
        .withColumn("record_offset", F.min("record_offset").over(this_hour_or_later))
    )
    return with_record_counts_at_offset(hourly_offsets, records).select(
        *PARTITION_KEY,
        "hour_start",
        col("record_offset").alias("rewind_offset"),
        col("records_from").alias("records_to_replay"),
    )


def batch_offset_ranges(
    spark: SparkSession, data_dir: str, batch_seconds: int = 5
) -> DataFrame:
    """Return the offset range and record count of each text partition per batch (five seconds by default)."""
    return compute_arrival_batches(
        read_table(spark, data_dir, "text_messages"), timedelta(seconds=batch_seconds)
    )


def catch_up_batch_plan(
    spark: SparkSession,
    data_dir: str,
    records_per_second: int = 1000,
    batch_seconds: int = 3,
) -> DataFrame:
    """Plan a full replay of the event log as offset ranges that respect the per-partition rate limit."""
    return plan_replay_batches(
        read_table(spark, data_dir, "event_messages"),
        records_per_second * batch_seconds,
    )


def offset_rewind_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour, return the offset to store so that a consumer reprocesses everything from that hour on."""
    return find_rewind_offsets(read_table(spark, data_dir, "event_messages"))
