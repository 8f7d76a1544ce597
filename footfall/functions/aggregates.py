"""Aggregation helpers. Ties are broken deterministically, so results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, struct, when

from footfall.functions.times import MICROSECOND, period_index

MERGE_GROUPS = 256


def most_frequent(value: Column, frequency: Column) -> Column:
    """Return the non-null ``value`` with the highest ``frequency``, breaking ties by the smallest value."""
    return F.min(
        when(
            value.isNotNull(), struct((-frequency).alias("rank"), value.alias("value"))
        )
    )["value"]


def most_recent(value: Column, timestamp: Column) -> Column:
    """Return the non-null ``value`` with the latest ``timestamp``, breaking ties by the smallest value."""
    return most_frequent(value, period_index(timestamp, MICROSECOND))


def merge_group() -> Column:
    """Return a grouping key for partially merging per-partition sketches, so no single task merges them all."""
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
