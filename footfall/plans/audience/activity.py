"""Active user counts and sign-up cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnull,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from footfall.functions.events import (
    event_date,
    is_non_empty,
    has_event_time,
    is_login,
    is_sign_up,
)
from footfall.sources.tables import read_table

ACTIVITY_PERIODS = (1, 7, 30)


def active_users(events: DataFrame) -> DataFrame:
    """For each date with activity, count new users and exact distinct users over the trailing 1, 7 and 30 days.

    An active user has exactly one first active day in a period, so counting those days gives the
    distinct count. Whether a day is the first depends only on the gap since the previous active day, so
    users are reduced to a small gap histogram per date before dates are exploded into their periods.
    """
    max_period = max(ACTIVITY_PERIODS)
    previous_date = lag("event_date").over(
        Window.partitionBy("event_subject").orderBy("event_date")
    )
    gap_histogram = (
        events.filter(has_event_time() & is_non_empty("event_subject"))
        .select("event_subject", event_date())
        .distinct()
        .withColumn("pause", datediff("event_date", previous_date))
        .groupBy(
            "event_date",
            isnull("pause").alias("is_new"),
            least("pause", lit(max_period)).alias("pause"),
        )
        .count()
    )
    age = col("age")

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def count_active_users(days: int) -> Column:
        return count_users_if((age < days) & (age + col("pause") >= days)).alias(
            f"users_{days}d"
        )

    return (
        gap_histogram.withColumn("age", explode(sequence(lit(0), lit(max_period - 1))))
        .groupBy(date_add("event_date", age).alias("event_date"))
        .agg(
            *map(count_active_users, ACTIVITY_PERIODS),
            count_users_if((age == 0) & col("is_new")).alias("new_users"),
        )
        .filter(col("users_1d") > 0)
    )


def cohort_retention(events: DataFrame, days: int) -> DataFrame:
    """Compute login retention from day 0 to day ``days``, with cohorts defined by first sign-up date."""
    first_sign_up = F.min(when(col("signed_up"), col("event_date")))
    day_no = datediff("event_date", "cohort_date")
    cohort_activity = (
        events.filter(
            has_event_time()
            & is_non_empty("event_subject")
            & (is_sign_up() | is_login())
        )
        .groupBy("event_subject", event_date())
        .agg(
            bool_or(is_sign_up()).alias("signed_up"),
            bool_or(is_login()).alias("logged_in"),
        )
        .withColumn(
            "cohort_date", first_sign_up.over(Window.partitionBy("event_subject"))
        )
        .filter(day_no.between(0, days))
        .groupBy("cohort_date", day_no.alias("day_no"))
        .agg(count("*").alias("users"), count_if("logged_in").alias("retained"))
    )
    # Every member is active on day 0, so the maximum daily user count is the cohort size.
    cohorts = cohort_activity.groupBy("cohort_date").agg(
        F.max("users").alias("cohort_users"),
        map_from_entries(collect_list(struct("day_no", "retained"))).alias(
            "retained_by_day"
        ),
    )
    retained = coalesce(try_element_at("retained_by_day", "day_no"), lit(0))
    return cohorts.withColumn("day_no", explode(sequence(lit(0), lit(days)))).select(
        "cohort_date",
        "day_no",
        "cohort_users",
        retained.alias("retained_users"),
        (retained / col("cohort_users")).alias("retention"),
    )


def active_users_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact counts of daily, weekly and monthly active users and first-time users."""
    return active_users(read_table(spark, data_dir, "event_history"))


def signup_cohort_retention(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Report the daily login retention rate of each sign-up cohort, over 30 days by default."""
    return cohort_retention(read_table(spark, data_dir, "event_history"), days)
