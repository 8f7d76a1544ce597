"""Headcount and team membership changes derived from month-end snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    lpad,
    row_number,
    when,
)

from footfall.functions.delimited import NULL_MARKER
from footfall.functions.times import floor_div
from footfall.operators.joins import join_lookup, prevent_broadcast
from footfall.schemas import TEAM_KEY
from footfall.sources.tables import read_table
from footfall.sources.text import parse_group_lines

MONTH_PATTERN = r"\A(?!0000)\d{4}(0[1-9]|1[0-2])\z"


def compute_headcounts(detail_df: DataFrame) -> DataFrame:
    """Count distinct employees and lines per month and team, with subtotals by region, college and month."""
    keys = ("year_month", *TEAM_KEY)
    level = (
        when(grouping("college") == 1, "month")
        .when(grouping("region") == 1, "college")
        .when(grouping("team") == 1, "region")
        .otherwise("team")
    )
    return (
        detail_df.filter(_has_employee())
        .groupingSets([keys[:depth] for depth in range(1, len(keys) + 1)], *keys)
        .agg(
            level.alias("level"),
            count_distinct("employee_id").alias("employees"),
            count("*").alias("line_count"),
        )
        .select("level", *keys, "employees", "line_count")
    )


def count_monthly_moves(detail_df: DataFrame) -> DataFrame:
    """Count month-over-month membership changes per team, where both months have data.

    A new member is ``moved_in`` if they were in any team the previous month, otherwise ``joined``.
    A former member is ``moved_out`` if they are in any team this month, otherwise ``departed``.
    """
    members_df = _memberships(detail_df)
    exploded_df = members_df.withColumn("age", explode(lit([0, 1]))).withColumn(
        "month", col("month") + col("age")
    )

    def flag_presence(
        keys: list[str], current_col: str, previous_col: str
    ) -> DataFrame:
        return exploded_df.groupBy(*keys).agg(
            (F.min("age") == 0).alias(current_col),
            (F.max("age") == 1).alias(previous_col),
        )

    team_presence_df = flag_presence(
        ["month", "employee_id", *TEAM_KEY], "is_member", "was_member"
    )
    employment_df = flag_presence(
        ["month", "employee_id"], "is_employed", "was_employed"
    )
    comparable_months_df = flag_presence(["month"], "has_lines", "had_lines").filter(
        "has_lines and had_lines"
    )
    entered_team = ~col("was_member")
    left_team = ~col("is_member")
    move_conditions = {
        "stayed": ~entered_team & ~left_team,
        "moved_in": entered_team & col("was_employed"),
        "joined": ~col("was_employed"),
        "moved_out": left_team & col("is_employed"),
        "departed": ~col("is_employed"),
    }
    return (
        join_lookup(
            team_presence_df, prevent_broadcast(employment_df), ["month", "employee_id"]
        )
        .groupBy("month", *TEAM_KEY)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in move_conditions.items()
            )
        )
        .join(comparable_months_df, "month", "left_semi")
        .select(
            _format_month(col("month")).alias("year_month"), *TEAM_KEY, *move_conditions
        )
    )


def build_assignment_periods(detail_df: DataFrame) -> DataFrame:
    """Merge consecutive months into periods per employee and team; ``is_current`` marks those in the latest month."""
    members_df = _memberships(detail_df)
    assignment_keys = ["employee_id", *TEAM_KEY]
    # Gaps and islands: month minus row number is constant across consecutive months.
    island_id = col("month") - row_number().over(
        Window.partitionBy(*assignment_keys).orderBy("month")
    )
    return (
        members_df.withColumn("run", island_id)
        .groupBy(*assignment_keys, "run")
        .agg(F.min("month").alias("first"), F.max("month").alias("last"))
        .select(
            *assignment_keys,
            _format_month(col("first")).alias("first_month"),
            _format_month(col("last")).alias("last_month"),
            (col("last") - col("first") + 1).alias("months"),
            (col("last") == members_df.agg(F.max("month")).scalar()).alias(
                "is_current"
            ),
        )
    )


def _has_employee() -> Column:
    return ~col("employee_id").isin("", NULL_MARKER)


def _memberships(detail_df: DataFrame) -> DataFrame:
    """Return distinct (employee, team, month) rows for valid months, encoding each month as a sequential index."""
    year_month = col("year_month")
    month_index = (
        year_month.substr(1, 4).try_cast("int") * 12
        + year_month.substr(5, 2).try_cast("int")
        - 1
    )
    valid_df = detail_df.filter(_has_employee() & year_month.rlike(MONTH_PATTERN))
    return valid_df.select(
        "employee_id", *TEAM_KEY, month_index.alias("month")
    ).distinct()


def _format_month(month_index: Column) -> Column:
    return lpad(
        (floor_div(month_index, 12) * 100 + month_index % 12 + 1).cast("string"), 6, "0"
    )


def _read_member_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_group_lines(read_table(spark, data_dir, "group_detail_lines"))


def team_headcount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end headcount by team; employees in multiple teams count once per subtotal."""
    return compute_headcounts(_read_member_detail(spark, data_dir))


def employee_monthly_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees who stayed, joined, left or changed teams between consecutive month ends."""
    return count_monthly_moves(_read_member_detail(spark, data_dir))


def employee_assignment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse month-end snapshots into continuous team assignment periods for each employee."""
    return build_assignment_periods(_read_member_detail(spark, data_dir))
