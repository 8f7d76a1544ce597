"""Audits of the offset ranges committed by consumers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from footfall.operators.offsets import offset_block, with_record_counts_at_offset
from footfall.operators.ordered import (
    RunningAggregate,
    with_previous,
    with_running_aggregates,
)
from footfall.schemas import PARTITION_KEY
from footfall.sources.tables import read_table, read_all_topics
from footfall.storage import checkpoint_dataframe

CONSUMER_KEY = ("groupid", *PARTITION_KEY)


def find_commit_discontinuities(commits: DataFrame) -> DataFrame:
    """Return commits that do not start where the previous one ended, labelled ``gap``, ``repeat`` or ``rewind``."""
    order_by = ["commit_id", "from_offset", "until_offset"]
    lagged = with_previous(
        commits.select(*CONSUMER_KEY, *order_by),
        CONSUMER_KEY,
        order_by,
        offset_block("commit_id"),
    )
    start = col("from_offset")
    previous_until = col("previous.until_offset")
    is_repeat = (start == col("previous.from_offset")) & (
        col("until_offset") == previous_until
    )
    return lagged.filter(start != previous_until).select(
        "commit_id",
        *CONSUMER_KEY,
        start,
        previous_until.alias("previous_until"),
        when(start > previous_until, "gap")
        .when(is_repeat, "repeat")
        .otherwise("rewind")
        .alias("kind"),
        F.abs(start - previous_until).alias("offsets"),
    )


def count_deliveries(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the records delivered once, more than once or never, per consumer group and partition.

    A sweep line avoids a range join between records and commits. Each range boundary is mapped to
    its ``place``, the number of records below it. A running sum over these positions gives the delivery
    count of every record up to the next boundary. The number of records delivered at least n times is
    the sum of the positions where that count drops below n, minus the sum of those where it reaches n.
    """
    start = col("from_offset")
    until = col("until_offset")
    weight = (start < until).cast("int")
    boundaries = array(
        struct(
            start.alias("record_offset"),
            weight.alias("step"),
            lit(True).alias("is_start"),
        ),
        struct(
            until.alias("record_offset"),
            (-weight).alias("step"),
            lit(False).alias("is_start"),
        ),
    )
    offset_deltas = (
        commits.select(*CONSUMER_KEY, inline(boundaries))
        .groupBy(*CONSUMER_KEY, "record_offset", "is_start")
        .agg(F.sum("step").alias("step"))
    )
    position_deltas = (
        with_record_counts_at_offset(offset_deltas, records)
        .groupBy(*CONSUMER_KEY, col("records_below").alias("place"), "records_from")
        .agg(
            F.sum("step").alias("step"),
            bool_or("is_start").alias("has_start"),
            bool_or(~col("is_start")).alias("has_end"),
        )
    )
    position = col("place")
    deliveries = col("deliveries")
    delivery_counts = with_running_aggregates(
        checkpoint_dataframe(position_deltas),
        CONSUMER_KEY,
        ["place"],
        offset_block("place"),
        deliveries=RunningAggregate(F.sum, col("step")),
    )

    def delivered_at_least(times: int) -> Column:
        covered_before = deliveries - col("step") >= times
        covered_after = deliveries >= times
        return F.sum(
            position * (covered_before.cast("int") - covered_after.cast("int"))
        )

    span = F.max(when(col("has_end"), position)) - F.min(
        when(col("has_start"), position)
    )
    records_in_span = greatest(span, lit(0))
    return delivery_counts.groupBy(*CONSUMER_KEY).agg(
        (delivered_at_least(1) - delivered_at_least(2)).alias("delivered_once"),
        delivered_at_least(2).alias("delivered_again"),
        (records_in_span - delivered_at_least(1)).alias("lost"),
        (F.max(position + col("records_from")) - records_in_span).alias("outside"),
        F.max(deliveries).alias("max_deliveries"),
    )


def commit_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches where a consumer skipped or reprocessed offsets."""
    return find_commit_discontinuities(read_table(spark, data_dir, "offset_commits"))


def record_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each consumer group read never, once or more than once, based on its commits."""
    return count_deliveries(
        read_all_topics(spark, data_dir), read_table(spark, data_dir, "offset_commits")
    )
