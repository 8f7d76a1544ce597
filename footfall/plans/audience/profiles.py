"""User profile table with one row per user, for downstream teams to join to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from footfall.functions.aggregates import most_frequent, most_recent
from footfall.functions.events import (
    event_date,
    is_non_empty,
    has_event_time,
    is_login,
    is_sign_up,
    null_if_empty,
)
from footfall.sinks.files import replace_table
from footfall.sources.tables import read_table

STRING_DIMENSIONS = ("device_id", "event_theme", "user_location")


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's activity totals, first sign-up, most frequent theme and latest location.

    Grouping sets aggregate each user's events by date, device, theme and location in one pass; in a row
    for one dimension the other three are null. A second aggregation rolls these up into the profile.
    """
    dimensions = ("event_date", *STRING_DIMENSIONS)
    totals = (
        events.filter(has_event_time() & is_non_empty("event_subject"))
        .withColumns(
            {
                "event_date": event_date(),
                **{name: null_if_empty(name) for name in STRING_DIMENSIONS},
            }
        )
        .withColumns(
            {
                "is_login": is_login(),
                "signup_time": when(is_sign_up(), col("event_time")),
            }
        )
        .groupingSets(
            [("event_subject", dimension) for dimension in dimensions],
            "event_subject",
            *dimensions
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("events"),
            count_if("is_login").alias("logins"),
            F.min("signup_time").alias("signup_time"),
        )
    )
    is_daily_total = col("event_date").isNotNull()
    return totals.groupBy("event_subject").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum(when(is_daily_total, col("events"))).alias("events"),
        count("event_date").alias("active_days"),
        count("device_id").alias("devices"),
        F.sum(when(is_daily_total, col("logins"))).alias("logins"),
        F.min("signup_time").alias("signup_time"),
        most_frequent(col("event_theme"), col("events")).alias("top_theme"),
        most_recent(col("user_location"), col("last_time")).alias("last_location"),
    )


def user_profile_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the table of user profiles."""
    profiles = build_user_profiles(read_table(spark, data_dir, "event_history"))
    return replace_table(profiles, output_dir, "t_user_profile")
