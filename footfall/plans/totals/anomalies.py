"""Detect spikes and drops in daily counts per event type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    when,
)

from footfall.operators.totals import COUNT_KEY, count_events
from footfall.sources.tables import read_table
from footfall.storage import checkpoint_dataframe

BASELINE_DAYS = 7


def find_anomalies(
    counts_df: DataFrame, min_baseline: int, spike_factor: float, drop_factor: float
) -> DataFrame:
    """Return daily counts that spike or drop relative to their baseline, the median of the previous seven days.

    A missing day counts as 0 and can be flagged as a drop, unless that date has no events of any type.
    Each count is exploded over the next seven days to avoid a cross join of event types and dates.
    """
    days_ahead = col("days_ahead")
    count = col("count")
    baseline = col("baseline")
    prior_counts_desc = sort_array(collect_list(when(days_ahead > 0, count)), asc=False)
    anomaly_type = when(count > baseline * spike_factor, "spike").when(
        count < baseline * drop_factor, "drop"
    )
    return (
        counts_df.withColumn(
            "days_ahead", explode(sequence(lit(0), lit(BASELINE_DAYS)))
        )
        .withColumn("event_date", date_add("event_date", days_ahead))
        .groupBy(*COUNT_KEY)
        .agg(
            F.sum(when(days_ahead == 0, count).otherwise(0)).alias("count"),
            coalesce(get(prior_counts_desc, BASELINE_DAYS // 2), lit(0)).alias(
                "baseline"
            ),
        )
        .withColumn("kind", anomaly_type)
        .filter((baseline >= min_baseline) & col("kind").isNotNull())
        .join(counts_df.select("event_date").distinct(), "event_date", "left_semi")
    )


def event_count_anomalies(
    spark: SparkSession,
    data_dir: str,
    min_baseline: int = 5,
    spike_factor: float = 2.0,
    drop_factor: float = 0.5,
) -> DataFrame:
    """Detect spikes and drops in daily event counts, such as those caused by campaigns or broken tracking."""
    counts_df = checkpoint_dataframe(
        count_events(read_table(spark, data_dir, "event_history"))
    )
    return find_anomalies(counts_df, min_baseline, spike_factor, drop_factor)
