"""The latest known state of each device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from footfall.functions.events import is_non_empty, has_event_time
from footfall.operators.decode import decode_first
from footfall.schemas import RECORD_KEY, event_schema
from footfall.sinks.live_tables import HASHED_PUBLISH_EVERY, partition_by_hash
from footfall.sources.tables import stream_messages
from footfall.streaming.runner import StreamJob, table_job

STATE_FIELDS = ("event_id", "event_subject", "app_version", "net_addr")
STATE_SCHEMA = (
    "device_id string, events bigint, first_time timestamp_ntz, last_time timestamp_ntz, "
    f"{event_schema(STATE_FIELDS)}, topic string, partition_id bigint, record_offset bigint"
)


def device_state_job(
    records: DataFrame,
    output_dir: str | None = None,
    publish_every: int = HASHED_PUBLISH_EVERY,
) -> StreamJob:
    """Maintain one row per device with the fields of its latest event.

    Events are ordered by event time, with log position as the tiebreaker. Both are stored in the
    table, so out-of-order events cannot overwrite newer state.
    """
    event_time = col("event_time")
    states = (
        decode_first(records, ["device_id", "event_time", *STATE_FIELDS])
        .filter(has_event_time() & is_non_empty("device_id"))
        .withColumns(
            {"events": lit(1), "first_time": event_time, "last_time": event_time}
        )
        .select(
            "device_id", "events", "first_time", "last_time", *STATE_FIELDS, *RECORD_KEY
        )
    )
    table_options = {
        "partitioning": partition_by_hash("device_id"),
        "publish_every": publish_every,
    }
    return table_job(
        states,
        output_dir,
        "t_device_state",
        STATE_SCHEMA,
        _merge_device_states,
        **table_options,
    )


def _merge_device_states(states: DataFrame) -> DataFrame:
    merged = states.groupBy("device_id").agg(
        F.sum("events").alias("events"),
        F.min("first_time").alias("first_time"),
        F.max(struct("last_time", *RECORD_KEY, *STATE_FIELDS)).alias("latest"),
    )
    return merged.select("device_id", "events", "first_time", "latest.*")


def stream_device_latest_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each device's event count, first and last event times, and latest state from the stream."""
    job = device_state_job(stream_messages(spark, data_dir), output_dir)
    return job.catch_up().result().drop(*RECORD_KEY)
