"""Profile late-arriving events and restate the daily totals they affect."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    when,
)

from footfall.functions.events import event_date, has_event_time, null_if_empty
from footfall.operators.decode import decode_first
from footfall.sinks.files import replace_partitions, replace_table
from footfall.sources.tables import read_messages, read_table
from footfall.storage import materialize, new_folder

DAILY_TABLE = "t_daily_figures"


def compute_arrival_profile(records_df: DataFrame) -> DataFrame:
    """Count events by event date and arrival delay (``days_late``), with their cumulative share of the day."""
    days_late = datediff(
        col("record_time").cast("date"), col("event_time").cast("date")
    )
    date_window = Window.partitionBy("event_date")
    return (
        decode_first(records_df, ["event_time"])
        .filter(has_event_time())
        .groupBy(event_date(), days_late.alias("days_late"))
        .agg(count("*").alias("events"))
        .withColumn(
            "events_so_far", F.sum("events").over(date_window.orderBy("days_late"))
        )
        .withColumn(
            "share_so_far", col("events_so_far") / F.sum("events").over(date_window)
        )
    )


def build_daily_figures(history_df: DataFrame, output_dir: str) -> DataFrame:
    """Write daily event and distinct device counts to a table partitioned by ``event_date``."""
    return replace_table(
        _aggregate_daily_figures(_count_daily_device_events(history_df, new=False)),
        output_dir,
        DAILY_TABLE,
        "event_date",
    )


def restate_daily_figures(
    history_df: DataFrame, records_df: DataFrame, output_dir: str
) -> DataFrame:
    """Recompute and overwrite only the date partitions with events in ``records_df``; return the full table.

    The affected dates are safe to broadcast: parsed timestamps have four-digit years, which bounds their number.
    If ``history_df`` is partitioned by ``event_date``, only the affected partitions are read.
    """
    events_df = decode_first(records_df, ["event_time", "device_id"])
    new_counts_df = materialize(
        _count_daily_device_events(events_df, new=True), "late-events"
    )
    affected_dates_df = broadcast(new_counts_df.select("event_date").distinct())
    dated_history_df = (
        history_df
        if "event_date" in history_df.columns
        else history_df.withColumn("event_date", event_date())
    )
    affected_history_df = dated_history_df.join(
        affected_dates_df, "event_date", "left_semi"
    )
    metrics_df = _aggregate_daily_figures(
        _count_daily_device_events(affected_history_df, new=False).unionByName(
            new_counts_df
        )
    )
    return replace_partitions(metrics_df, output_dir, DAILY_TABLE, "event_date")


def _count_daily_device_events(events_df: DataFrame, new: bool) -> DataFrame:
    grouped_events = events_df.filter(has_event_time()).groupBy(
        event_date(), null_if_empty("device_id").alias("device_id")
    )
    counts_df = grouped_events.agg(count("*").alias("events"))
    return counts_df.withColumn("new_events", col("events") if new else lit(0))


def _aggregate_daily_figures(device_counts_df: DataFrame) -> DataFrame:
    state = (
        when(col("new_events") == 0, "kept")
        .when(col("new_events") == col("events"), "new")
        .otherwise("restated")
    )
    metrics_df = device_counts_df.groupBy("event_date").agg(
        F.sum("events").alias("events"),
        F.sum("new_events").alias("new_events"),
        count_distinct("device_id").alias("devices"),
    )
    # Each date is written to its own file, so parallelise the write even when there are few rows.
    num_partitions = device_counts_df.sparkSession.sparkContext.defaultParallelism
    return metrics_df.withColumn("state", state).repartition(
        num_partitions, "event_date"
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each daily total by arrival delay, to show when it becomes reliable."""
    return compute_arrival_profile(read_messages(spark, data_dir))


def late_day_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build daily metrics from the event history, then restate the dates affected by incoming messages."""
    output_dir = output_dir or new_folder(spark, DAILY_TABLE)
    history_df = read_table(spark, data_dir, "event_history")
    build_daily_figures(history_df, output_dir)
    return restate_daily_figures(history_df, read_messages(spark, data_dir), output_dir)
