"""Dashboard aggregates: an event cube, top targets, and traffic by referrer and campaign."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    row_number,
)

from footfall.functions.events import (
    event_date,
    is_non_empty,
    has_event_time,
    null_if_empty,
)
from footfall.functions.urls import url_host, url_parameter
from footfall.operators.joins import join_lookup
from footfall.sources.tables import read_table

CUBE_DIMENSIONS = ("event_date", "biz_sys", "terminal", "event_theme")


def cube_events(events_df: DataFrame) -> DataFrame:
    """Count events and distinct users for every subset of the dimensions; ``rolled_up`` is the grouping ID.

    Events are pre-aggregated by user and dimensions because the cube expands each input row 16 times.
    """
    return (
        events_df.filter(has_event_time())
        .withColumn("event_date", event_date())
        .groupBy(*CUBE_DIMENSIONS, null_if_empty("event_subject").alias("user"))
        .count()
        .cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("events"),
            count_distinct("user").alias("users"),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, "events", "users")
    )


def rank_targets(events_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most clicked targets per day and theme, with distinct device counts and click share.

    Spark also applies the limit on ``place`` before the shuffle, so no task sorts an entire theme.
    """
    group_keys = ["event_date", "event_theme"]
    clicks_df = events_df.filter(
        has_event_time() & is_non_empty("event_target")
    ).withColumn("event_date", event_date())
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("events"), "event_target"
    )
    top_targets_df = (
        clicks_df.groupBy(*group_keys, "event_target")
        .agg(
            count("*").alias("events"),
            count_distinct(null_if_empty("device_id")).alias("devices"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    return join_lookup(
        top_targets_df, clicks_df.groupBy(*group_keys).count(), group_keys
    ).select(
        *group_keys,
        "place",
        "event_target",
        "events",
        "devices",
        (col("events") / col("count")).alias("share")
    )


def traffic_by_origin(events_df: DataFrame) -> DataFrame:
    """Count events and distinct devices per day, referrer host and UTM campaign."""
    host = url_host(col("referrer")).alias("referrer_host")
    campaign = url_parameter(col("page_url"), "utm_campaign").alias("campaign")
    return (
        events_df.filter(has_event_time())
        .groupBy(event_date(), host, campaign)
        .agg(
            count("*").alias("events"),
            count_distinct(null_if_empty("device_id")).alias("devices"),
        )
    )


def event_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users for every combination of day, business system, terminal and theme."""
    return cube_events(read_table(spark, data_dir, "event_history"))


def top_targets_day(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the most clicked targets per day and theme (top ten by default)."""
    return rank_targets(read_table(spark, data_dir, "event_history"), places)


def referrer_campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by referrer host and UTM campaign."""
    return traffic_by_origin(read_table(spark, data_dir, "event_history"))
