"""Last-touch attribution of paid orders to advisory teams, based on the preceding consultation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, date_format, lit, when

from footfall.functions.events import (
    event_date,
    is_non_empty,
    has_event_time,
    is_payment,
    price,
)
from footfall.operators.joins import join_lookup, prevent_broadcast
from footfall.operators.ranges import as_of_join
from footfall.schemas import TEAM_KEY
from footfall.sources.tables import read_table
from footfall.sources.text import parse_team_members


def attribute_orders(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Return each paid order with the ``employee_id`` of the buyer's last consultation within ``lookback``, or null.

    Payments are deduplicated on user, time, course and price, since an order can be sent more than once.
    """
    events = events.filter(has_event_time() & is_non_empty("event_subject"))
    payments = events.filter(is_payment()).select(
        "event_subject", "event_time", "event_target", price()
    )
    consultations = (
        events.filter(is_non_empty("extend1"))
        .groupBy("event_subject", "event_time")
        .agg(F.min("extend1").alias("employee_id"))
    )
    is_recent = col("latest.event_time") >= col("event_time") - lit(lookback)
    orders = as_of_join(payments.distinct(), consultations, ["event_subject"])
    return orders.withColumn(
        "employee_id", when(is_recent, col("latest.employee_id"))
    ).drop("latest")


def revenue_by_team(orders: DataFrame, member_lines: DataFrame) -> DataFrame:
    """Return monthly ``orders`` and ``revenue`` per team, with unattributed orders under a null team.

    Credit for an employee in several teams is split equally, so the team totals sum to the overall total.
    ``unpriced_orders`` counts the orders with no parsable price; they are included in ``orders`` but add no revenue.
    """
    join_key = ["employee_id", "year_month"]
    members = parse_team_members(member_lines)
    allocations = join_lookup(
        members,
        prevent_broadcast(members.groupBy(*join_key).agg(count("*").alias("teams"))),
        join_key,
    )
    team_count = coalesce("teams", lit(1))
    return (
        orders.groupBy(
            "employee_id", date_format(event_date(), "yyyyMM").alias("year_month")
        )
        .agg(
            count("*").alias("orders"),
            count_if(col("price").isNull()).alias("unpriced"),
            coalesce(F.sum(col("price").cast("double")), lit(0.0)).alias("amount"),
        )
        .join(prevent_broadcast(allocations), join_key, "left")
        .groupBy("year_month", *TEAM_KEY)
        .agg(
            count("teams").alias("advisers"),
            F.sum(col("orders") / team_count).alias("orders"),
            F.sum(col("amount") / team_count).alias("revenue"),
            F.sum(col("unpriced") / team_count).alias("unpriced_orders"),
        )
    )


def team_revenue_credit(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return monthly orders and revenue per team, attributed by the buyer's last consultation within ``lookback``."""
    orders = attribute_orders(read_table(spark, data_dir, "event_history"), lookback)
    return revenue_by_team(orders, read_table(spark, data_dir, "group_detail_lines"))
