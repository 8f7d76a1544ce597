"""User loyalty metrics: daily login streaks and weekly growth accounting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    max_by,
    row_number,
    when,
)

from footfall.functions.aggregates import most_frequent
from footfall.functions.events import event_date, is_non_empty, has_event_time, is_login
from footfall.functions.times import week_start
from footfall.sources.tables import read_table


def compute_login_streaks(events: DataFrame) -> DataFrame:
    """Compute each user's login day count, longest streak (the earliest on a tie) and latest streak."""
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = date_sub(
        "event_date",
        row_number().over(Window.partitionBy("event_subject").orderBy("event_date")),
    )
    return (
        events.filter(has_event_time() & is_non_empty("event_subject") & is_login())
        .select("event_subject", event_date())
        .distinct()
        .withColumn("run", streak_id)
        .groupBy("event_subject", "run")
        .agg(
            count("*").alias("days"),
            F.min("event_date").alias("first"),
            F.max("event_date").alias("last"),
        )
        .groupBy("event_subject")
        .agg(
            F.sum("days").alias("login_days"),
            F.max("days").alias("longest_streak"),
            most_frequent(col("first"), col("days")).alias("longest_from"),
            max_by("days", "last").alias("latest_streak"),
            F.max("last").alias("last_login_date"),
        )
    )


def compute_weekly_lifecycle(events: DataFrame) -> DataFrame:
    """Count weekly active users as ``new``, ``retained`` from the previous week or ``returned`` after inactivity.

    ``lapsed`` users were active in the previous week but not the current one, so the change in active users is
    new + returned - lapsed. Weeks with only lapsed users are included, up to the last week with data.
    """
    week = col("week_start")
    user_window = Window.partitionBy("event_subject").orderBy("week_start")
    gap_days = datediff(week, lag(week).over(user_window))
    stage = (
        when(gap_days.isNull(), "new")
        .when(gap_days == 7, "retained")
        .otherwise("returned")
    )
    lapses_next_week = ~lead(week).over(user_window).eqNullSafe(date_add(week, 7))
    stage_by_week = create_map(
        week, "stage", date_add(week, 7), when(col("lapses"), "lapsed")
    )
    counts = (
        count_if(col("stage") == name).alias(name)
        for name in ("new", "retained", "returned", "lapsed")
    )
    valid_events = events.filter(has_event_time() & is_non_empty("event_subject"))
    user_weeks = valid_events.select(
        "event_subject", week_start(event_date()).alias("week_start")
    )
    return (
        user_weeks.distinct()
        .withColumns({"stage": stage, "lapses": lapses_next_week})
        .select(explode(stage_by_week).alias("week_start", "stage"))
        .filter(
            col("stage").isNotNull() & (week <= user_weeks.agg(F.max(week)).scalar())
        )
        .groupBy(week)
        .agg(count_if(col("stage") != "lapsed").alias("active"), *counts)
    )


def user_login_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's longest and latest streak of consecutive login days."""
    return compute_login_streaks(read_table(spark, data_dir, "event_history"))


def user_lifecycle_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in weekly active users by new, retained, returned and lapsed users."""
    return compute_weekly_lifecycle(read_table(spark, data_dir, "event_history"))
