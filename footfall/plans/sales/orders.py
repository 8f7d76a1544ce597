"""Conversion funnel from course view to payment."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from footfall.functions.events import (
    CART_EVENT,
    COURSE_VIEW_EVENT,
    ORDER_EVENT,
    is_non_empty,
    has_event_time,
    is_payment,
)
from footfall.operators.joins import join_lookup
from footfall.sources.tables import read_table
from footfall.storage import checkpoint_dataframe

FUNNEL_KEY = ("event_subject", "event_target")


def build_ordered_funnel(events: DataFrame, steps: Mapping[str, Column]) -> DataFrame:
    """For each target, count the users who complete each of the ``steps`` at or after all the previous steps.

    Matching the earliest qualifying event for a step never rules out a later step, so only one
    timestamp per user and target is carried forward.
    """
    valid_events = events.filter(
        has_event_time() & is_non_empty("event_subject") & is_non_empty("event_target")
    )
    reached, step_results = None, []
    for name, is_step in steps.items():
        step_events = valid_events.filter(is_step).select(*FUNNEL_KEY, "event_time")
        if reached is not None:
            step_events = join_lookup(step_events, reached, FUNNEL_KEY).filter(
                col("event_time") >= col("since")
            )
        reached = checkpoint_dataframe(
            step_events.groupBy(*FUNNEL_KEY).agg(F.min("event_time").alias("since"))
        )
        step_results.append(reached.select("event_target", lit(name).alias("step")))
    user_counts = (count_if(col("step") == name).alias(name) for name in steps)
    return (
        reduce(DataFrame.union, step_results).groupBy("event_target").agg(*user_counts)
    )


def course_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each course, count the users who view it, add it to the cart, order it and pay, in that order."""
    event_type = col("event_id")
    steps = {
        "viewed": event_type == COURSE_VIEW_EVENT,
        "added_to_cart": event_type == CART_EVENT,
        "ordered": event_type == ORDER_EVENT,
        "paid": is_payment(),
    }
    return build_ordered_funnel(read_table(spark, data_dir, "event_history"), steps)
