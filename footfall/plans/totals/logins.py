"""Login and sign-up metrics by download channel and app version."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
    unix_date,
    when,
)

from footfall.functions.events import (
    has_event_time,
    is_login,
    is_login_attempt,
    null_if_empty,
)
from footfall.operators.totals import count_logins
from footfall.sources.tables import read_table


def compute_running_login_totals(events_df: DataFrame) -> DataFrame:
    """Count daily logins and sign-ups per channel, with rolling (seven calendar days) and cumulative totals."""
    cumulative_window = Window.partitionBy("download_channel").orderBy(
        unix_date("event_date")
    )
    windows = {"7d": cumulative_window.rangeBetween(-6, 0), "total": cumulative_window}
    running_totals = {
        f"{measure}_{suffix}": F.sum(measure).over(window)
        for suffix, window in windows.items()
        for measure in ("login_on", "sign_up")
    }
    return count_logins(
        events_df.filter(has_event_time()), "download_channel"
    ).withColumns(running_totals)


def compute_success_rate_by_version(events_df: DataFrame) -> DataFrame:
    """Compute the login success rate per terminal and app version, and the rate of the terminal's other versions."""

    def sum_other_versions(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("terminal")) - col(column)

    attempts = count("*")
    successes = count_if(is_login())
    version_stats_df = (
        events_df.filter(is_login_attempt())
        .groupBy("terminal", "app_version")
        .agg(
            attempts.alias("attempts"),
            successes.alias("successes"),
            (successes / attempts).alias("success_rate"),
            count_distinct(when(~is_login(), null_if_empty("event_subject"))).alias(
                "failed_users"
            ),
        )
    )
    other_versions_rate = try_divide(
        sum_other_versions("successes"), sum_other_versions("attempts")
    )
    return version_stats_df.withColumn("other_versions_rate", other_versions_rate)


def login_signup_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logins and sign-ups per download channel and day, with rolling seven-day and cumulative totals."""
    return compute_running_login_totals(read_table(spark, data_dir, "event_history"))


def login_success_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare login success rates across app versions on the same terminal to detect broken releases."""
    return compute_success_rate_by_version(read_table(spark, data_dir, "event_history"))
