"""Archive a streaming log to the data directory read by the batch jobs.

These streams are append-only, so they use Spark's built-in file sink, whose commit log gives every Spark
reader exactly-once semantics. The trigger interval is long to avoid small files in each date partition.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.events import event_date
from footfall.operators.decode import decode_first
from footfall.schemas import EVENT_FIELDS, RECORD_FIELDS
from footfall.sources.tables import stream_messages, table_path
from footfall.storage import new_folder
from footfall.streaming.runner import TriggeredStream, checkpoint_folder


@dataclass(frozen=True)
class ArchiveJob(TriggeredStream):
    """Appends a stream to ``table`` in the data directory, partitioned by the stream's last column."""

    stream: DataFrame
    data_dir: str
    table: str
    interval: timedelta = timedelta(minutes=15)

    def result(self) -> DataFrame:
        return self.stream.sparkSession.read.schema(self.stream.schema).parquet(
            table_path(self.data_dir, self.table)
        )

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        date_col = self.stream.columns[-1]
        writer = (
            self.stream.hint("rebalance", date_col)
            .writeStream.format("parquet")
            .partitionBy(date_col)
            .trigger(**trigger)
        )
        writer.option(
            "checkpointLocation", checkpoint_folder(self.data_dir, self.table)
        )
        return writer.start(table_path(self.data_dir, self.table))


def log_archive_job(
    records: DataFrame, data_dir: str, table: str = "event_messages"
) -> ArchiveJob:
    """Archive raw records, partitioned by record date, to keep them beyond the broker's retention period."""
    dated_records = records.select(
        *RECORD_FIELDS, col("record_time").cast("date").alias("record_date")
    )
    return ArchiveJob(dated_records, data_dir, table)


def event_archive_job(records: DataFrame, data_dir: str) -> ArchiveJob:
    """Archive decoded events to ``event_history``, partitioned by event date. Invalid records are dropped."""
    return ArchiveJob(
        decode_first(records).select(*EVENT_FIELDS, event_date()),
        data_dir,
        "event_history",
    )


def stream_event_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream events into a history table for the batch jobs, partitioned by event date."""
    job = event_archive_job(
        stream_messages(spark, data_dir), output_dir or new_folder(spark, "archive")
    )
    return job.catch_up().result()
