"""Delivery delays and heavy hitters, estimated in one pass with bounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from footfall.functions.aggregates import merge_group
from footfall.functions.events import is_non_empty
from footfall.functions.times import MICROS_PER_SECOND, micros_between
from footfall.sources.tables import read_table

PERCENTILES = (50, 90, 99)
# The rank error of an estimated percentile is at most the row count divided by this value.
PERCENTILE_ACCURACY = 2000


def estimate_delay_percentiles(events: DataFrame) -> DataFrame:
    """Estimate percentiles of the client-to-server delay in seconds, per arrival day and terminal."""
    delay = micros_between(col("event_time"), col("create_time")) / MICROS_PER_SECOND
    estimates = percentile_approx(
        delay, [percentile / 100 for percentile in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        events.dropna(subset=["event_time", "create_time"])
        .groupBy(col("create_time").cast("date").alias("create_date"), "terminal")
        .agg(
            count("*").alias("events"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def find_heavy_hitter_addresses(
    events: DataFrame, min_share: float, error: float
) -> DataFrame:
    """Return every address with at least ``min_share`` of the events, and none with less than ``min_share - error``.

    A frequent-items sketch of n entries miscounts by at most 3.5 / n of all events. It is sized for
    a quarter of ``error``, and the threshold is set halfway between the two bounds.
    """
    threshold = min_share - error / 2
    max_items_tracked = lit(math.ceil(4 * 3.5 / error))
    top_k = lit(math.ceil(1 / (min_share - error)))
    partial_sketches = (
        events.filter(is_non_empty("net_addr"))
        .select("net_addr", merge_group())
        .groupBy("merge_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("net_addr"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("events"),
        )
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    # Group by a constant so that empty input, which has no sketch to estimate from, yields no rows.
    overall = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        F.sum("events").alias("total_events"),
    )
    candidates = overall.select(
        inline("top").alias("net_addr", "events"), "total_events"
    )
    return candidates.filter(col("events") >= col("total_events") * threshold)


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of events reaching the server."""
    return estimate_delay_percentiles(read_table(spark, data_dir, "event_history"))


def approx_heavy_addresses(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the network addresses that send at least ``min_share`` of all events, without counting every address."""
    return find_heavy_hitter_addresses(
        read_table(spark, data_dir, "event_history"), min_share, error
    )
