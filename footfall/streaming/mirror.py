"""A CDC mirror of the source table that applies updates and deletes instead of appending them."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.changes import (
    CHANGE_SCHEMA,
    decode_changes,
    is_delete,
    last_changes,
)
from footfall.schemas import EVENT_FIELDS, event_schema
from footfall.sinks.live_tables import HASHED_PUBLISH_EVERY, partition_by_hash
from footfall.sources.tables import stream_messages
from footfall.streaming.runner import StreamJob, table_job


def mirror_job(
    records: DataFrame,
    output_dir: str | None = None,
    publish_every: int = HASHED_PUBLISH_EVERY,
) -> StreamJob:
    """Maintain the latest row version for each id.

    Deletes are retained as tombstones in the table's ledger, so a late-arriving older change cannot restore the row.
    """
    schema = f"{CHANGE_SCHEMA}, {event_schema()}"
    changes = decode_changes(records)
    table_options = {
        "partitioning": partition_by_hash("id"),
        "publish_every": publish_every,
        "shrinks": True,
    }
    return table_job(
        changes,
        output_dir,
        "t_event_mirror",
        schema,
        last_changes,
        view=_exclude_deletes,
        **table_options,
    )


def _exclude_deletes(changes: DataFrame) -> DataFrame:
    return changes.filter(~is_delete()).select(*EVENT_FIELDS)


def stream_event_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each row upserted by the stream, excluding deleted rows."""
    return mirror_job(stream_messages(spark, data_dir), output_dir).catch_up().result()
