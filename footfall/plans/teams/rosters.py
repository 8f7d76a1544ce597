"""Validate each group's leaders against its members using Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.delimited import NULL_MARKER
from footfall.sources.tables import read_table
from footfall.sources.text import parse_group_lines

_ROSTERS_SQL = """
WITH leaders AS (
    SELECT DISTINCT year_month, college, region, team, group_a, employee_id, true AS leads
    FROM {status}
    WHERE employee_id NOT IN ('', :null_mark)
),
members AS (
    SELECT DISTINCT year_month, college, region, team, group_a, employee_id, true AS belongs
    FROM {detail}
    WHERE employee_id NOT IN ('', :null_mark)
)
SELECT year_month, college, region, team, group_a,
    min(employee_id) FILTER (WHERE leads) AS leader_id,
    count(belongs) AS members,
    CASE
        WHEN count(leads) = 0 THEN 'no_leader'
        WHEN count(belongs) = 0 THEN 'no_members'
        WHEN count(leads) > 1 THEN 'several_leaders'
        WHEN count_if(leads AND belongs) = 0 THEN 'outside_leader'
        ELSE 'consistent'
    END AS state
FROM leaders FULL JOIN members USING (year_month, college, region, team, group_a, employee_id)
GROUP BY year_month, college, region, team, group_a
"""


def check_rosters(status_df: DataFrame, detail_df: DataFrame) -> DataFrame:
    """Return the leader (lowest ID if several), member count and ``state`` for each group and month.

    The join key includes the employee ID, which spreads large groups across tasks and avoids skew.
    """
    return status_df.sparkSession.sql(
        _ROSTERS_SQL, {"null_mark": NULL_MARKER}, status=status_df, detail=detail_df
    )


def group_roster_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that at each month end every group has exactly one leader, who is also a member."""
    status_df = parse_group_lines(read_table(spark, data_dir, "group_status_lines"))
    detail_df = parse_group_lines(read_table(spark, data_dir, "group_detail_lines"))
    return check_rosters(status_df, detail_df)
