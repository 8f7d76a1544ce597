"""Compaction of the append-only detail table: deduplicate and partition by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from footfall.functions.events import event_date, is_non_empty
from footfall.schemas import EVENT_FIELDS
from footfall.sinks.files import replace_table
from footfall.sources.tables import read_table


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per event, with its ``event_date`` and the number of ``copies`` in the input.

    Rows are deduplicated by uuid, keeping the most recently updated one. Rows without a uuid are
    duplicates only if all their columns are equal.
    """
    has_uuid = is_non_empty("uuid").eqNullSafe(True)
    copies = count("*").alias("copies")
    other_cols = [name for name in EVENT_FIELDS if name not in ("uuid", "update_time")]
    by_uuid = (
        events.filter(has_uuid)
        .groupBy("uuid")
        .agg(F.max(struct("update_time", *other_cols)).alias("kept"), copies)
    )
    by_content = events.filter(~has_uuid).groupBy(*EVENT_FIELDS).agg(copies)
    deduplicated = by_uuid.select("uuid", "kept.*", "copies").unionByName(by_content)
    return deduplicated.select(*EVENT_FIELDS, event_date(), "copies")


def detail_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate replayed and resent events, then write and return the detail table partitioned by event date.

    Rebalancing writes a small partition as one file and splits a large one into files of the advisory size.
    """
    events = deduplicate_events(read_table(spark, data_dir, "event_history")).hint(
        "rebalance", "event_date"
    )
    return replace_table(events, output_dir, "t_event_detail_by_date", "event_date")
