"""Readers for the Parquet tables in a data directory. Each is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from footfall.schemas import RECORD_FIELDS, TABLE_SCHEMAS
from footfall.storage import Folder

# Messages compress about 10x, so this is roughly 1 GB uncompressed.
MAX_FILE_BYTES_PER_BATCH = 2**27

# Repartition into at most this many tasks per scan task, to limit the number of output files.
MAX_FAN_OUT = 8


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all topics as the union of change messages and plain-text messages."""
    events_df, text_df = (
        read_table(spark, data_dir, name)
        for name in ("event_messages", "text_messages")
    )
    return events_df.select(*RECORD_FIELDS).union(text_df.select(*RECORD_FIELDS))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change messages, repartitioned as needed for parallel parsing."""
    records = read_table(spark, data_dir, "event_messages")
    return repartition_for_parsing(records, records)


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change messages, repartitioned as needed for parallel parsing."""
    stream_df = stream_table(spark, data_dir, "event_messages")
    return repartition_for_parsing(
        stream_df, read_table(spark, data_dir, "event_messages")
    )


def repartition_for_parsing(
    records: DataFrame, scan_df: DataFrame, files_per_batch: int | None = None
) -> DataFrame:
    """Repartition ``records`` if ``scan_df``, a batch scan of the same files, would leave most cores idle.

    Parsing a message costs several times as much as shuffling it, and a Parquet row group cannot be
    split. Input that is large enough to saturate the cluster is not repartitioned.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    if scan_df.rdd.getNumPartitions() > cores:
        return records
    num_tasks = max(
        len(
            scan_df.select(spark_partition_id())
            .distinct()
            .take(files_per_batch or cores)
        ),
        1,
    )
    return (
        records.repartition(min(cores, num_tasks * MAX_FAN_OUT), "record_offset")
        if 2 * num_tasks < cores
        else records
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    max_bytes: int | None = MAX_FILE_BYTES_PER_BATCH,
    max_files: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or a growing directory of Parquet files, oldest first.

    Batch size is limited by ``max_files`` if set, otherwise by ``max_bytes``, with at least one file per batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files or max_bytes:
        reader.option(
            "maxFilesPerTrigger" if max_files else "maxBytesPerTrigger",
            max_files or max_bytes,
        )
    parent, _, name = path.rstrip("/").rpartition("/")
    folder = Folder(spark, parent or ".")
    # The file source rejects a single-file path, but accepts a glob that matches only that file.
    return reader.parquet(
        folder.child(f"{{{name}}}") if folder.has_file(name) else path
    )
