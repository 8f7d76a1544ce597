"""Stored consumer offsets: measuring the unread backlog and applying reported commits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from footfall.operators.joins import join_low_cardinality
from footfall.operators.offsets import value_bytes
from footfall.schemas import PARTITION_KEY, POSITION_KEY, RECORD_FIELDS, RECORD_KEY
from footfall.sinks.offset_store import FolderOffsetStore, OffsetStore
from footfall.sources.tables import read_table, read_all_topics
from footfall.storage import new_folder


def get_unread_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the records at or after the stored offsets of each ``groupid``. A null offset means the beginning."""
    joined = join_low_cardinality(
        records, positions, PARTITION_KEY, spread_by=col("record_offset")
    )
    unread = joined.filter(col("record_offset") >= coalesce("next_offset", lit(0)))
    return unread.select("groupid", *RECORD_FIELDS)


def measure_lag(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each group's backlog and ``state`` for every partition of the topics it has stored offsets for."""
    offset_bounds = records.groupBy(*PARTITION_KEY).agg(
        F.min("record_offset").alias("first_offset"),
        (F.max("record_offset") + 1).alias("end_offset"),
    )
    stored_offsets = positions.select(
        *POSITION_KEY, coalesce("next_offset", lit(0)).alias("stored")
    )
    backlogs = (
        get_unread_records(records, positions)
        .groupBy(*POSITION_KEY)
        .agg(
            count("*").alias("pending"),
            F.min("record_time").alias("oldest_pending_time"),
        )
    )
    stored_offset = col("stored")
    state = (
        when(stored_offset.isNull(), "unset")
        .when(stored_offset > col("end_offset"), "ahead")
        .when(stored_offset < col("first_offset"), "expired")
        .when(col("pending") > 0, "behind")
        .otherwise("current")
    )
    return (
        offset_bounds.join(positions.select("groupid", "topic").distinct(), "topic")
        .join(stored_offsets, list(POSITION_KEY), "left")
        .join(backlogs, list(POSITION_KEY), "left")
        .select(
            "groupid",
            *PARTITION_KEY,
            coalesce(stored_offset, "end_offset").alias("start_offset"),
            "end_offset",
            coalesce("pending", lit(0)).alias("pending_records"),
            "oldest_pending_time",
            state.alias("state"),
        )
    )


def measure_reclaimable_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Count each partition's records and bytes below ``keep_from``, the stored offset of its ``slowest_group``.

    Nothing is reclaimable in a partition with no stored offsets, since no group is known to have read it.
    """
    position = struct(
        coalesce("next_offset", lit(0)).alias("keep_from"),
        col("groupid").alias("slowest_group"),
    )
    slowest = (
        positions.groupBy(*PARTITION_KEY)
        .agg(F.min(position).alias("lowest"))
        .select(*PARTITION_KEY, "lowest.*")
    )
    record_sizes = records.select(*RECORD_KEY, value_bytes().alias("bytes"))
    is_read = col("record_offset") < col("keep_from")
    return (
        join_low_cardinality(
            record_sizes,
            slowest,
            PARTITION_KEY,
            spread_by=col("record_offset"),
            how="left",
        )
        .groupBy(*slowest.columns)
        .agg(
            count("*").alias("records"),
            F.sum("bytes").alias("value_bytes"),
            count_if(is_read).alias("releasable_records"),
            F.sum(when(is_read, col("bytes")).otherwise(0)).alias("releasable_bytes"),
        )
    )


def apply_commits(store: OffsetStore, commits: DataFrame) -> None:
    """Set each stored offset to the end of its latest commit, even if that moves it backwards."""
    latest_commits = commits.groupBy(*POSITION_KEY).agg(
        max_by("until_offset", "commit_id").alias("next_offset"),
        F.max("commit_id").alias("last_commit_id"),
    )
    store.replace(latest_commits)


def resume_from_stored_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly the records at or after each consumer group's stored offsets."""
    return get_unread_records(
        read_all_topics(spark, data_dir),
        read_table(spark, data_dir, "consumer_offsets"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition, and flag unusable stored offsets."""
    return measure_lag(
        read_all_topics(spark, data_dir),
        read_table(spark, data_dir, "consumer_offsets"),
    )


def log_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each log partition all its consumer groups have read, and which group is slowest."""
    return measure_reclaimable_records(
        read_all_topics(spark, data_dir),
        read_table(spark, data_dir, "consumer_offsets"),
    )


def offset_store_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the reported commits to a copy of the offset store, and return its contents."""
    store = FolderOffsetStore(spark, output_dir or new_folder(spark, "offset-store"))
    store.seed(read_table(spark, data_dir, "consumer_offsets"))
    apply_commits(store, read_table(spark, data_dir, "offset_commits"))
    return store.read()
