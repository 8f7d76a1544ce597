"""Approximate distinct counts of devices and users, using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from footfall.functions.aggregates import merge_group
from footfall.functions.events import event_date, is_non_empty, has_event_time
from footfall.functions.times import week_start
from footfall.operators.joins import prevent_broadcast
from footfall.sinks.files import replace_table
from footfall.sources.tables import read_table
from footfall.storage import checkpoint_dataframe

# Sketches of 2^14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14
THEMES_PER_BLOCK = 64


def build_daily_device_sketches(events: DataFrame) -> DataFrame:
    """Return the number of ``events`` and a HyperLogLog ``sketch`` of device IDs per day and theme."""
    return (
        events.filter(has_event_time() & is_non_empty("device_id"))
        .groupBy(event_date(), "event_theme")
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("device_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_devices_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up each theme's event count and estimated distinct devices by day, by week (from Monday) and overall."""
    day = col("event_date")
    period_starts = {"day": day, "week": week_start(day), "all": lit(None)}
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "event_theme")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"),
        )
    )


def estimate_audience_overlap(
    events: DataFrame, themes_per_block: int = THEMES_PER_BLOCK
) -> DataFrame:
    """Estimate the number of users in the union and intersection of each pair of themes.

    To avoid a self-join on users, events are aggregated into one theta sketch per theme, and the sketches
    are combined once per output row. Themes are hashed into blocks and joined on the block pair, so a
    sketch is shuffled once per block rather than once per theme pair.
    """
    sketches = checkpoint_dataframe(
        events.filter(is_non_empty("event_theme") & is_non_empty("event_subject"))
        .select("event_theme", "event_subject", merge_group())
        .groupBy("event_theme", "merge_group")
        .agg(theta_sketch_agg("event_subject", SKETCH_BITS).alias("sketch"))
        .groupBy("event_theme")
        .agg(theta_union_agg("sketch", SKETCH_BITS))
    )
    num_blocks = sketches.count() // themes_per_block + 1
    block = pmod(F.hash("event_theme"), lit(num_blocks))
    all_blocks = sequence(lit(0), lit(num_blocks - 1))
    replicated = sketches.select("*", block, explode(all_blocks))
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    overlap = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return (
        replicated.toDF("theme_a", "sketch_a", "block_a", "block_b")
        .join(
            prevent_broadcast(
                replicated.toDF("theme_b", "sketch_b", "block_b", "block_a")
            ),
            ["block_a", "block_b"],
        )
        .filter(col("theme_a") < col("theme_b"))
        .select(
            "theme_a",
            "theme_b",
            union_size.alias("either_users"),
            least(overlap, union_size).alias("both_users"),
        )
    )


def approx_distinct_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a small sketch per day and theme, and use them to estimate distinct devices per day, week and overall."""
    sketches = build_daily_device_sketches(read_table(spark, data_dir, "event_history"))
    return estimate_devices_by_period(
        replace_table(sketches, output_dir, "t_device_sketch_day")
    )


def approx_theme_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users each pair of themes has in common."""
    return estimate_audience_overlap(read_table(spark, data_dir, "event_history"))
