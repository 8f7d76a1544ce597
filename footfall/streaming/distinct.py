"""Streaming distinct counts, which are not additive across batches.

Spark's state store tracks every key seen, with no TTL. Each batch counts only new keys, which makes
the results additive. The tables therefore depend on the checkpoint, and a job refuses to resume
writing to a table whose checkpoint is missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    current_timestamp,
    explode,
    lit,
    when,
)

from footfall.functions.events import (
    ACCOUNT_FIELDS,
    event_date,
    is_non_empty,
    has_event_time,
    is_login,
    is_sign_up,
)
from footfall.operators.decode import decode_first
from footfall.operators.totals import COUNT_KEY
from footfall.sinks.ledger import sum_by_key
from footfall.sources.tables import stream_messages
from footfall.streaming.runner import StreamJob, table_job


def track_key_occurrences(
    stream: DataFrame, keys: Sequence[str], *running_aggs: Column
) -> DataFrame:
    """Return one row per key in each batch, with ``is_new`` and ``running_aggs`` computed over all batches.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines them map-side. In a stream, ``current_timestamp`` is the batch timestamp, so a key is
    new if all its rows have the same timestamp.
    """
    with_batch_time = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return with_batch_time.groupBy(*keys).agg(is_new.alias("is_new"), *running_aggs)


def daily_users_job(records: DataFrame, output_dir: str | None = None) -> StreamJob:
    """Maintain exact daily counts of distinct active, logged-in and signed-up users."""
    role_conditions = {
        "active_users": lit(True),
        "login_users": is_login(),
        "sign_up_users": is_sign_up(),
    }
    matched_roles = array(
        *(
            when(condition, index)
            for index, condition in enumerate(role_conditions.values())
        )
    )
    users = (
        decode_first(records, ["event_time", "event_subject", *ACCOUNT_FIELDS])
        .filter(has_event_time() & is_non_empty("event_subject"))
        .select(event_date(), "event_subject", explode(matched_roles).alias("role"))
        .filter(col("role").isNotNull())
    )

    def count_users(new_user_roles: DataFrame) -> DataFrame:
        counts = (
            count_if(col("role") == index).alias(name)
            for index, name in enumerate(role_conditions)
        )
        return new_user_roles.groupBy("event_date").agg(*counts)

    stream = (
        track_key_occurrences(users, users.columns)
        .filter("is_new")
        .select("event_date", "role")
    )
    schema = (
        "event_date date, active_users bigint, login_users bigint, sign_up_users bigint"
    )
    return table_job(
        stream,
        output_dir,
        "t_user_count_day",
        schema,
        sum_by_key(["event_date"]),
        count_users,
        stateful=True,
    )


def unique_counts_job(records: DataFrame, output_dir: str | None = None) -> StreamJob:
    """Maintain daily event counts, deduplicated by ``uuid``.

    In addition to one state row per uuid, each grouping key has a summary row with a null uuid that
    holds the running ``arrivals`` and ``without_uuid`` counts. These increase monotonically, so
    the table keeps their maximum, while the counts of new ``uuids`` are summed.
    """
    has_uuid = is_non_empty("uuid").eqNullSafe(True)
    summary_key = lit(None).cast("string")
    state_keys = when(has_uuid, array(summary_key, col("uuid"))).otherwise(
        array(summary_key)
    )
    events = (
        decode_first(records, ["event_time", "event_theme", "event_id", "uuid"])
        .filter(has_event_time())
        .withColumns({"event_date": event_date(), "lacks_uuid": ~has_uuid})
        .withColumn("uuid", explode(state_keys))
    )
    running_aggs = (
        F.count("*").alias("arrivals"),
        count_if("lacks_uuid").alias("without_uuid"),
    )
    is_new_uuid = col("is_new") & col("uuid").isNotNull()
    stream = track_key_occurrences(events, [*COUNT_KEY, "uuid"], *running_aggs).select(
        *COUNT_KEY,
        is_new_uuid.cast("bigint").alias("uuids"),
        "without_uuid",
        "arrivals"
    )
    schema = "event_date date, event_theme string, event_id string, uuids bigint, without_uuid bigint, arrivals bigint"
    table_name = "t_unique_event_count_day"
    return table_job(
        stream,
        output_dir,
        table_name,
        schema,
        _merge_partial_counts,
        stateful=True,
        view=_unique_counts,
    )


def _merge_partial_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*COUNT_KEY).agg(
        F.sum("uuids").alias("uuids"),
        F.max("without_uuid").alias("without_uuid"),
        F.max("arrivals").alias("arrivals"),
    )


def _unique_counts(tallies: DataFrame) -> DataFrame:
    count = col("uuids") + col("without_uuid")
    return tallies.select(
        *COUNT_KEY, count.alias("count"), (col("arrivals") - count).alias("duplicates")
    )


def stream_login_users_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily counts of distinct active, logged-in and signed-up users from the stream."""
    return (
        daily_users_job(stream_messages(spark, data_dir), output_dir)
        .catch_up()
        .result()
    )


def stream_dedup_event_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily unique and duplicate event counts, deduplicating resent, retried and updated events."""
    return (
        unique_counts_job(stream_messages(spark, data_dir), output_dir)
        .catch_up()
        .result()
    )
