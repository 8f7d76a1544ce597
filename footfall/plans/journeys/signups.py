"""Device-level sign-up funnel and traffic source attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from footfall.functions.events import (
    event_date,
    is_non_empty,
    has_event_time,
    is_login,
    is_sign_up,
    is_sign_up_attempt,
)
from footfall.operators.joins import join_lookup
from footfall.operators.ranges import summarize_ranges
from footfall.sources.tables import read_table

WEEK = timedelta(days=7)


def build_sign_up_funnel(
    events: DataFrame, conversion_window: timedelta = WEEK
) -> DataFrame:
    """Count devices that attempt sign-up, complete it and then log in within ``conversion_window``, by first-seen date.

    Logins are joined to sign-ups on device and date, which reduces skew from very active devices.
    """
    time = col("event_time")
    deadline = col("first_time") + lit(conversion_window)
    events = events.filter(has_event_time() & is_non_empty("device_id"))
    devices = events.groupBy("device_id").agg(
        F.min(time).alias("first_time"),
        F.min(when(is_sign_up_attempt(), time)).alias("attempt_time"),
        F.min(when(is_sign_up(), time)).alias("signup_time"),
    )
    first_date = col("first_time").cast("date").alias("first_date")
    attempted = col("attempt_time") <= deadline
    signed_up = col("signup_time") <= deadline
    window_date = date_add(first_date, col("day_no"))
    eligible_device_days = (
        devices.filter(attempted & signed_up)
        .withColumn(
            "day_no",
            explode(sequence(lit(0), datediff(deadline.cast("date"), first_date))),
        )
        .select(
            "device_id", window_date.alias("event_date"), "first_time", "signup_time"
        )
    )
    logins = events.filter(is_login()).select("device_id", event_date(), time)
    login_counts = (
        join_lookup(logins, eligible_device_days, ["device_id", "event_date"])
        .filter(time.between(col("signup_time"), deadline))
        .groupBy(first_date)
        .agg(count_distinct("device_id").alias("logged_in"))
    )
    sign_up_counts = devices.groupBy(first_date).agg(
        count("*").alias("devices"),
        count_if(attempted).alias("attempted"),
        count_if(signed_up).alias("signed_up"),
    )
    return sign_up_counts.join(login_counts, "first_date", "left").fillna(
        0, "logged_in"
    )


def attribute_sign_ups(events: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Attribute each sign-up to its device's first-touch and last-touch traffic sources in the ``lookback`` window."""
    events = events.filter(has_event_time() & is_non_empty("device_id"))
    sign_ups = events.filter(is_sign_up()).select("device_id", "event_time").distinct()
    touches = (
        events.filter(is_non_empty("user_source"))
        .groupBy("device_id", "event_time")
        .agg(count("*").alias("events"), F.min("user_source").alias("source"))
    )
    return summarize_ranges(sign_ups, touches, ["device_id"], before=lookback).select(
        "device_id",
        col("event_time").alias("signup_time"),
        col("first.source").alias("first_source"),
        col("last.source").alias("last_source"),
        col("last.event_time").alias("last_touch_time"),
        col("events").alias("touches"),
    )


def signup_login_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new devices that attempt sign-up, complete it and then log in within a week."""
    return build_sign_up_funnel(read_table(spark, data_dir, "event_history"))


def signup_source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sign-up to its device's first-touch and last-touch traffic sources in the preceding week."""
    return attribute_sign_ups(read_table(spark, data_dir, "event_history"))
