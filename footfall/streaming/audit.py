"""An audit trail of the event stream, so that every record is accounted for."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from footfall.functions.events import has_event_time
from footfall.operators.decode import classify_records
from footfall.operators.offsets import offset_ranges
from footfall.schemas import PARTITION_KEY, RECORD_KEY
from footfall.sinks.live_tables import AppendOnlyTable
from footfall.sources.tables import stream_messages
from footfall.streaming.runner import Batch, StreamJob, checkpoint_folder, job_folder

AUDIT_TABLE = "t_batch_audit"
AUDIT_SCHEMA = (
    "batch_no bigint, topic string, partition_id bigint, from_offset bigint, until_offset bigint, "
    "records bigint, bad_records bigint, untimed_events bigint"
)


def audit_job(records: DataFrame, output_dir: str | None = None) -> StreamJob:
    """Log the offset range and invalid record counts for each batch and partition."""
    output_dir = job_folder(records, output_dir, AUDIT_TABLE)
    audit_table = AppendOnlyTable(
        records.sparkSession, output_dir, AUDIT_TABLE, AUDIT_SCHEMA
    )

    def write_batch(batch: Batch) -> None:
        if batch.rows.isEmpty():
            return
        is_rejected = col("reason").isNotNull()
        entries = offset_ranges(
            batch.rows,
            bad_records=count_if(is_rejected),
            untimed_events=count_if(~is_rejected & ~has_event_time()),
        )
        audit_table.write(
            entries.withColumn("batch_no", lit(batch.number)), batch.number
        )

    stream = classify_records(records, ["event_time"]).select(
        *RECORD_KEY, "reason", "event_time"
    )
    return StreamJob(
        stream,
        write_batch,
        {AUDIT_TABLE: audit_table},
        checkpoint_folder(output_dir, AUDIT_TABLE),
    )


def summarize_audit(entries: DataFrame) -> DataFrame:
    """Aggregate audit entries by topic partition."""
    return entries.groupBy(*PARTITION_KEY).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        *(
            F.sum(name).alias(name)
            for name in ("records", "bad_records", "untimed_events")
        ),
        count("*").alias("batches"),
    )


def stream_batch_audit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the event stream and return a per-partition summary of records read and rejected."""
    job = audit_job(stream_messages(spark, data_dir), output_dir)
    return summarize_audit(job.catch_up().result())
