"""Bot detection based on the intervals between a device's events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, log, stddev_pop, when

from footfall.functions.events import (
    PLACEHOLDER_DEVICE,
    event_date,
    is_non_empty,
    has_event_time,
)
from footfall.functions.times import MICROS_PER_SECOND, micros_between
from footfall.operators.joins import join_lookup
from footfall.operators.sessions import with_next_in_session
from footfall.operators.totals import COUNT_KEY
from footfall.sources.tables import read_table

# The inputs at which the regularity, pace and confidence factors each equal 0.5.
HALF_VARIATION = 0.5
HALF_PACE_SECONDS = 2.0
HALF_CONFIDENCE_INTERVALS = 10

BOT_SCORE_THRESHOLD = 0.5


def score_devices(
    events: DataFrame, threshold: float = BOT_SCORE_THRESHOLD
) -> DataFrame:
    """Compute a bot ``score`` from 0 to 1 for each device from its inter-event intervals within sessions.

    Human intervals span orders of magnitude and bot intervals do not, so they are measured on a log
    scale: ``typical_pause_seconds`` is their geometric mean and ``pause_variation`` the standard deviation
    of their logs. The score is high if the intervals are too regular or too short for a human, and shrinks
    towards 0 for small samples. Events with the same timestamp are treated as resends and add no
    interval. The placeholder id is shared by many clients and scores 0.
    """
    interval_seconds = (
        micros_between(col("event_time"), col("next.event_time")) / MICROS_PER_SECOND
    )
    log_interval = log(when(interval_seconds > 0, interval_seconds))
    interval_stats = (
        with_next_in_session(
            events.filter(has_event_time() & is_non_empty("device_id")), "device_id", []
        )
        .groupBy("device_id")
        .agg(
            F.sum("events").alias("events"),
            count(log_interval).alias("pauses"),
            exp(avg(log_interval)).alias("typical_pause_seconds"),
            stddev_pop(log_interval).alias("pause_variation"),
        )
    )
    regularity = 1 / (1 + (col("pause_variation") / HALF_VARIATION) ** 4)
    pace = 1 / (1 + (col("typical_pause_seconds") / HALF_PACE_SECONDS) ** 4)
    confidence = col("pauses") / (col("pauses") + HALF_CONFIDENCE_INTERVALS)
    is_scorable = (col("pauses") > 0) & (col("device_id") != PLACEHOLDER_DEVICE)
    score = when(is_scorable, greatest(regularity, pace) * confidence).otherwise(0.0)
    return interval_stats.withColumn("score", score).withColumn(
        "is_automated", col("score") >= threshold
    )


def count_human_and_bot_events(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Split the daily event counts between devices flagged as bots in ``scores`` and all other traffic."""
    bot_devices = scores.filter("is_automated").select("device_id", "is_automated")
    device_counts = (
        events.filter(has_event_time())
        .groupBy(event_date(), "event_theme", "event_id", "device_id")
        .count()
    )
    bot_event_count = F.sum(when(col("is_automated"), col("count")).otherwise(0))
    return (
        join_lookup(device_counts, bot_devices, ["device_id"])
        .groupBy(*COUNT_KEY)
        .agg(
            (F.sum("count") - bot_event_count).alias("human_events"),
            bot_event_count.alias("automated_events"),
        )
    )


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score devices for bot behaviour based on the pace and regularity of their events."""
    return score_devices(read_table(spark, data_dir, "event_history"))


def human_event_count_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count human and bot events separately per date, theme and event type."""
    events = read_table(spark, data_dir, "event_history")
    return count_human_and_bot_events(events, score_devices(events))
