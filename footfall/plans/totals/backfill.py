"""Backfill daily totals from the detail table and reconcile stored totals against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from footfall.operators.totals import COUNT_KEY, count_events, count_logins
from footfall.sinks.files import replace_table
from footfall.sources.tables import read_table


def reconcile(stored_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Compare each key's stored ``event_count`` with the count recomputed from ``events_df``."""
    stored_count = col("stored_count")
    detail_count = col("detail_count")
    difference = coalesce(stored_count, lit(0)) - coalesce(detail_count, lit(0))
    state = (
        when(detail_count.isNull(), "only_stored")
        .when(stored_count.isNull(), "only_detail")
        .when(difference == 0, "equal")
        .when(difference > 0, "over")
        .otherwise("under")
    )
    return (
        stored_df.unionByName(count_events(events_df), allowMissingColumns=True)
        .groupBy(*COUNT_KEY)
        .agg(
            F.sum("event_count").alias("stored_count"),
            F.sum("count").alias("detail_count"),
        )
        .withColumns({"difference": difference, "state": state})
    )


def reconcile_logins(stored_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Compare each day's stored ``login_on_num`` and ``sign_up_num`` with counts recomputed from ``events_df``."""
    counts_match = (col("login_on_num") == col("login_on")) & (
        col("sign_up_num") == col("sign_up")
    )
    state = (
        when(col("login_on").isNull(), "only_stored")
        .when(col("login_on_num").isNull(), "only_detail")
        .when(counts_match, "equal")
        .otherwise("different")
    )
    return (
        stored_df.unionByName(count_logins(events_df), allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("login_on_num", "login_on", "sign_up_num", "sign_up")
            )
        )
        .withColumn("state", state)
    )


def event_count_day_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill counts per day, theme and event type from the detail table, overwriting any previous output."""
    counts_df = count_events(read_table(spark, data_dir, "event_history"))
    return replace_table(counts_df, output_dir, "t_event_count_day_rebuilt")


def login_signup_day_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill daily login and sign-up counts from the detail table, overwriting any previous output."""
    counts_df = count_logins(read_table(spark, data_dir, "event_history"))
    return replace_table(counts_df, output_dir, "t_login_sign_up_day_rebuilt")


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored daily counts against the detail table to find missing or duplicated batches."""
    stored_df = read_table(spark, data_dir, "stored_event_counts")
    return reconcile(stored_df, read_table(spark, data_dir, "event_history"))


def login_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored daily login and sign-up counts against the detail table."""
    stored_df = read_table(spark, data_dir, "stored_login_counts")
    return reconcile_logins(stored_df, read_table(spark, data_dir, "event_history"))
