"""Log partition diagnostics: offset gaps and load skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from footfall.functions.aggregates import most_frequent
from footfall.operators.offsets import offset_block, value_bytes
from footfall.operators.ordered import with_previous
from footfall.schemas import PARTITION_KEY, RECORD_KEY
from footfall.sources.tables import read_table, read_all_topics


def find_gaps(records: DataFrame) -> DataFrame:
    """Return one row per offset gap in a partition, with the record times before and after it."""
    lagged = with_previous(
        records.select(*RECORD_KEY, "record_time"),
        PARTITION_KEY,
        ["record_offset", "record_time"],
        offset_block(),
    )
    gap_from = col("previous.record_offset") + 1
    return lagged.filter(col("record_offset") > gap_from).select(
        *PARTITION_KEY,
        gap_from.alias("gap_from"),
        col("record_offset").alias("gap_until"),
        (col("record_offset") - gap_from).alias("missing_offsets"),
        col("previous.record_time").alias("time_before"),
        col("record_time").alias("time_after"),
    )


def compute_daily_load(records: DataFrame) -> DataFrame:
    """Compute each partition's daily record, byte and key counts, most frequent key and share of the topic."""
    key = col("record_key")
    key_records = col("key_records")
    topic_records = F.sum("records").over(Window.partitionBy("topic", "record_date"))
    return (
        records.groupBy(
            *PARTITION_KEY, col("record_time").cast("date").alias("record_date"), key
        )
        .agg(count("*").alias("key_records"), F.sum(value_bytes()).alias("key_bytes"))
        .groupBy(*PARTITION_KEY, "record_date")
        .agg(
            F.sum(key_records).alias("records"),
            F.sum("key_bytes").alias("value_bytes"),
            count(key).alias("distinct_keys"),
            most_frequent(key, key_records).alias("top_key"),
            F.max(when(key.isNotNull(), key_records).otherwise(0)).alias(
                "top_key_records"
            ),
        )
        .withColumn("topic_share", col("records") / topic_records)
    )


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset gaps in each partition, to distinguish missing records from unread ones."""
    return find_gaps(read_all_topics(spark, data_dir))


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily load and hottest key of each event log partition."""
    return compute_daily_load(read_table(spark, data_dir, "event_messages"))
