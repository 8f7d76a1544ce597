"""Sequential pattern mining over users' daily event sequences."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    flatten,
    get,
    lag,
    lead,
    size,
    sort_array,
    struct,
    when,
)

from footfall.functions.events import event_date, is_non_empty, has_event_time
from footfall.functions.times import period_index
from footfall.operators.joins import join_lookup
from footfall.sources.tables import read_table
from footfall.storage import checkpoint_dataframe

JOURNEY_KEY = ("event_subject", "event_date")

# Must divide a day evenly, so that no time bucket spans two journeys.
PRUNING_INTERVAL = timedelta(hours=1)


def mine_frequent_paths(events: DataFrame, min_support: float) -> DataFrame:
    """Find strictly time-ordered patterns of two or three event types in at least ``min_support`` of all journeys.

    A journey is one user's events on one day. Infrequent types and redundant events are pruned before
    PrefixSpan runs, so sequence length depends on the number of event types rather than events.
    """
    valid_events = events.filter(
        has_event_time() & is_non_empty("event_subject") & is_non_empty("event_id")
    )
    steps = checkpoint_dataframe(prune_redundant_events(valid_events)).withColumn(
        "event_date", event_date()
    )
    journey_count = steps.select(*JOURNEY_KEY).distinct().count()
    min_count = max(1, math.ceil(Fraction(str(min_support)) * journey_count))
    event_types = steps.groupBy("event_id").agg(
        (count_distinct(*JOURNEY_KEY) >= min_count).alias("is_frequent")
    )
    # Collapse infrequent events into one empty itemset, so journeys with no other events still count towards the total.
    time, event_type = (
        when(col("is_frequent"), col(name)) for name in ("event_time", "event_id")
    )
    sequences = checkpoint_dataframe(
        join_lookup(steps, event_types, ["event_id"])
        .groupBy(*JOURNEY_KEY, time.alias("time"))
        .agg(collect_list(event_type).alias("kinds"))
        .groupBy(*JOURNEY_KEY)
        .agg(
            sort_array(collect_list(struct("time", "kinds")))["kinds"].alias("sequence")
        )
    )
    # Subtract 0.5 so that PrefixSpan's floating-point threshold rounds up to exactly min_count.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / max(journey_count, 1), maxPatternLength=3
    )
    pattern = flatten("sequence")
    return (
        prefix_span.findFrequentSequentialPatterns(sequences)
        .filter((size("sequence") >= 2) & (size(pattern) == size("sequence")))
        .select(
            *(
                get(pattern, i).alias(f"{name}_event")
                for i, name in enumerate(("first", "second", "third"))
            ),
            col("freq").alias("journeys"),
            (col("freq") / journey_count).alias("support"),
        )
    )


def prune_redundant_events(events: DataFrame) -> DataFrame:
    """Prune each user's events while preserving all sequential patterns of up to three event types.

    Within a time bucket, a pattern can always match the first event of its first type, the last event
    of its last type, and the earliest eligible event in between. An event is therefore kept if it is the
    last of its type, or the first of its type since any type first appeared. A pattern that spans
    buckets consists of shorter patterns, which each bucket also preserves.
    """
    time = col("event_time")
    bucket_window = Window.partitionBy("event_subject", "stretch").orderBy(time)
    type_window = Window.partitionBy("event_subject", "stretch", "event_id").orderBy(
        time
    )
    prior_type_count = count_if("is_first").over(bucket_window) - count_if(
        "is_first"
    ).over(bucket_window.rangeBetween(0, 0))
    follows_new_type = col("kinds_before") > lag("kinds_before").over(type_window)
    return (
        events.select("event_subject", "event_id", time)
        .distinct()
        .withColumn("stretch", period_index(time, PRUNING_INTERVAL))
        .repartition("event_subject", "stretch")
        .withColumn("is_first", lag(time).over(type_window).isNull())
        .withColumn("kinds_before", prior_type_count)
        .withColumn(
            "is_essential",
            col("is_first") | follows_new_type | lead(time).over(type_window).isNull(),
        )
        .filter("is_essential")
        .select("event_subject", "event_id", time)
    )


def frequent_event_paths(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Find sequential patterns of two or three events in at least ``min_support`` (default 1%) of user-days."""
    return mine_frequent_paths(
        read_table(spark, data_dir, "event_history"), min_support
    )
