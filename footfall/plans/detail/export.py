"""Export the event detail to the warehouse as a delimited text table."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.events import event_date
from footfall.schemas import EVENT_FIELDS, event_schema
from footfall.sinks.files import replace_text_table
from footfall.sources.tables import read_table
from footfall.sources.text import read_text_table
from footfall.storage import new_folder


def event_warehouse_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the detail table as delimited text partitioned by event date, then read it back and return it.

    Free-text fields can contain line breaks and delimiters; these are escaped so that every value round-trips.
    """
    events = read_table(spark, data_dir, "event_history").select(
        *EVENT_FIELDS, event_date()
    )
    events = events.hint("rebalance", "event_date")
    path = replace_text_table(
        events,
        output_dir or new_folder(spark, "export"),
        "t_event_detail_text",
        "event_date",
    )
    return read_text_table(spark, path, event_schema(), "event_date date")
