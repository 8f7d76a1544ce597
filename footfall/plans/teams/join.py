"""The group join: match each of a college's status lines to the member lines of the same team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from footfall.operators.joins import repeat_rows
from footfall.schemas import TEAM_KEY
from footfall.sources.tables import read_table
from footfall.sources.text import parse_group_lines, read_lines

# By default, the join reports on the School of Design.
DEFAULT_COLLEGE = "设计学院"


def join_groups(status: DataFrame, detail: DataFrame, college: str) -> DataFrame:
    """Left join a college's ``status`` rows to the ``detail`` rows of the same team, regardless of month.

    Returns the status row's ``year_month`` and the detail row's ``college``, which is null if unmatched.
    A plain join would produce a large team's entire cross product in one task. Since no other detail
    column is needed, both sides are pre-aggregated to counts and the rows are replicated after the join.
    """
    in_college = col("college") == college
    status_counts = (
        status.filter(in_college)
        .groupBy(*TEAM_KEY, "year_month")
        .agg(count("*").alias("lines"))
    )
    detail_counts = (
        detail.filter(in_college).groupBy(*TEAM_KEY).agg(count("*").alias("partners"))
    )
    joined_counts = (
        status_counts.join(detail_counts, list(TEAM_KEY), "left")
        .groupBy(
            "year_month",
            when(col("partners").isNotNull(), col("college")).alias("college"),
        )
        .agg(F.sum(col("lines") * coalesce("partners", lit(1))).alias("copies"))
    )
    return repeat_rows(joined_counts, "copies")


def join_group_folders(
    spark: SparkSession,
    status_folder: str,
    detail_folder: str,
    college: str = DEFAULT_COLLEGE,
) -> DataFrame:
    """Run the group join on two warehouse text folders."""
    status = parse_group_lines(read_lines(spark, status_folder))
    detail = parse_group_lines(read_lines(spark, detail_folder))
    return join_groups(status, detail, college)


def compute_join_coverage(status: DataFrame, detail: DataFrame) -> DataFrame:
    """Count each team's status and detail lines, and the rows that their left join would produce."""
    status_lines = col("status_lines")
    detail_lines = col("detail_lines")
    state = (
        when(detail_lines == 0, "only_status")
        .when(status_lines == 0, "only_detail")
        .otherwise("matched")
    )
    return (
        status.withColumn("is_status", lit(True))
        .unionByName(detail.withColumn("is_status", lit(False)))
        .dropna(subset=TEAM_KEY)
        .groupBy(*TEAM_KEY)
        .agg(
            count_if("is_status").alias("status_lines"),
            count_if(~col("is_status")).alias("detail_lines"),
        )
        .withColumns(
            {
                "left_join_rows": status_lines * greatest(detail_lines, lit(1)),
                "state": state,
            }
        )
    )


def group_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report group join coverage for all colleges: teams missing on either side, and row counts per team."""
    status = parse_group_lines(read_table(spark, data_dir, "group_status_lines"))
    detail = parse_group_lines(read_table(spark, data_dir, "group_detail_lines"))
    return compute_join_coverage(status, detail)
