"""Jobs that resume from and commit to the offset store. Their ``settings`` are passed to ``Consumer``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from footfall.operators.bounded import create_local_dataframe
from footfall.operators.decode import decode_first
from footfall.operators.offsets import offset_ranges, value_bytes
from footfall.operators.totals import EVENT_COUNTS
from footfall.schemas import PARTITION_KEY, POSITION_KEY, RECORD_SCHEMA
from footfall.sinks.event_tables import totals_table
from footfall.sinks.live_tables import AppendOnlyTable
from footfall.sinks.offset_store import FolderOffsetStore, OffsetStore
from footfall.sources.logs import (
    FileLog,
    RecordLog,
    collect_positions,
    filter_from_positions,
)
from footfall.sources.tables import read_table, table_path
from footfall.storage import new_folder
from footfall.streaming.consumer import Consumer, classify_position, start_offset
from footfall.streaming.runner import REFRESH_INTERVAL, StreamJob

# The topic and consumer groups under which the jobs store their offsets.
OFFSET_TRACKER_TOPIC = "test"
OFFSET_TRACKER_GROUP = "SparkKafkaDemo"
EVENT_GROUP = "commerce-consumer-group"
REPORT_GROUP = "weekly-report"

OFFSET_TRACKER_INTERVAL = timedelta(seconds=5)
DELIVERY_TABLE = "t_delivered_record"
RANGE_TABLE = "t_consumed_range"
RANGE_SCHEMA = (
    "batch_no bigint, topic string, partition_id bigint, groupid string, "
    "from_offset bigint, until_offset bigint, records bigint"
)


def keeper_job(
    log: RecordLog,
    store: OffsetStore,
    group: str,
    output_dir: str,
    show: bool = False,
    **settings,
) -> StreamJob:
    """Consume a topic, append each batch's offset ranges to a table, and commit the new offsets.

    Empty batches commit nothing. ``show`` prints the first records of each batch.
    """

    def build_entries(records: DataFrame, batch_no: int) -> DataFrame:
        if show:
            records.show()
        return offset_ranges(records).withColumns(
            {"batch_no": lit(batch_no), "groupid": lit(group)}
        )

    range_table = AppendOnlyTable(store.spark, output_dir, RANGE_TABLE, RANGE_SCHEMA)
    consumer = Consumer(log, store, group, range_table, rewindable=True, **settings)
    return consumer.job(RANGE_TABLE, build_entries, OFFSET_TRACKER_INTERVAL)


def counting_job(
    log: RecordLog, store: OffsetStore, group: str, output_dir: str, **settings
) -> StreamJob:
    """Maintain daily event counts. Invalid records are skipped, but their offsets are still committed."""

    def build_entries(records: DataFrame, batch_no: int) -> DataFrame:
        return EVENT_COUNTS.of(decode_first(records, EVENT_COUNTS.fields))

    totals = totals_table(store.spark, output_dir, EVENT_COUNTS)
    consumer = Consumer(log, store, group, totals, rewindable=False, **settings)
    return consumer.job(EVENT_COUNTS.name, build_entries, REFRESH_INTERVAL)


def delivery_job(
    log: RecordLog, store: OffsetStore, group: str, output_dir: str, **settings
) -> StreamJob:
    """Append each raw record to a table exactly once, tagged with the ``batch_no`` that delivered it."""

    def build_entries(records: DataFrame, batch_no: int) -> DataFrame:
        return records.withColumn("batch_no", lit(batch_no))

    schema = f"{RECORD_SCHEMA}, batch_no bigint"
    target = AppendOnlyTable(store.spark, output_dir, DELIVERY_TABLE, schema)
    consumer = Consumer(log, store, group, target, rewindable=False, **settings)
    return consumer.job(DELIVERY_TABLE, build_entries, REFRESH_INTERVAL)


def offset_keeper_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = OFFSET_TRACKER_GROUP,
    topic: str = OFFSET_TRACKER_TOPIC,
) -> DataFrame:
    """Consume a text topic from its stored offsets; return the offset store's rows with consumed record counts."""
    output_dir = output_dir or new_folder(spark, "offset-keeper")
    store = FolderOffsetStore(spark, output_dir).seed(
        read_table(spark, data_dir, "consumer_offsets")
    )
    log = FileLog(table_path(data_dir, "text_messages"), [topic])
    ranges = keeper_job(log, store, group, output_dir).catch_up().result()
    consumed_counts = ranges.groupBy(*POSITION_KEY).agg(
        F.sum("records").alias("records_consumed")
    )
    positions = store.read().drop("last_commit_id")
    return positions.join(consumed_counts, list(POSITION_KEY), "left").fillna(
        0, "records_consumed"
    )


def event_counts_with_offset_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = EVENT_GROUP,
) -> DataFrame:
    """Count events starting from the group's stored offsets and return the daily totals."""
    output_dir = output_dir or new_folder(spark, "event-counts")
    store = FolderOffsetStore(spark, output_dir).seed(
        read_table(spark, data_dir, "consumer_offsets")
    )
    log = FileLog(table_path(data_dir, "event_messages"))
    return counting_job(log, store, group, output_dir).catch_up().result()


def consumer_recovery_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    group: str = REPORT_GROUP,
    reset: str = "latest",
    batch_share: float = 0.25,
) -> DataFrame:
    """Reset missing or out-of-range offsets, deliver the backlog in bounded batches, and report on both.

    Each batch is limited to ``batch_share`` of the backlog's bytes, unless it contains a single record.
    """
    output_dir = output_dir or new_folder(spark, "recovery")
    offsets_df = read_table(spark, data_dir, "consumer_offsets")
    log = FileLog(table_path(data_dir, "event_messages"))
    stored_offsets = collect_positions(
        offsets_df.filter(col("groupid") == group), coalesce("next_offset", lit(0))
    )
    log_ranges = log.extents(spark, settled={})
    start_offsets = {
        key: start_offset(stored_offsets.get(key), bounds, reset)
        for key, bounds in log_ranges.items()
    }
    backlog_bytes = (
        filter_from_positions(
            read_table(spark, data_dir, "event_messages"), start_offsets
        )
        .agg(F.sum(value_bytes()))
        .first()[0]
    )

    store = FolderOffsetStore(spark, output_dir).seed(offsets_df)
    byte_limit = int((backlog_bytes or 0) * batch_share)
    delivered = (
        delivery_job(
            log, store, group, output_dir, reset=reset, max_batch_bytes=byte_limit
        )
        .catch_up()
        .result()
    )
    status_rows = [
        (*key, classify_position(stored_offsets.get(key), bounds), start_offsets[key])
        for key, bounds in log_ranges.items()
    ]
    committed_offsets = (
        store.read()
        .filter(col("groupid") == group)
        .select(*PARTITION_KEY, "next_offset")
    )
    return (
        create_local_dataframe(
            spark,
            status_rows,
            "topic string, partition_id bigint, state string, start_offset bigint",
        )
        .join(committed_offsets, list(PARTITION_KEY))
        .join(_summarize_deliveries(delivered), list(PARTITION_KEY), "left")
        .fillna(0)
    )


def _summarize_deliveries(delivered: DataFrame) -> DataFrame:
    """Return each partition's record, byte and batch counts, and its largest batch's size across all partitions."""
    return (
        delivered.groupBy("batch_no", *PARTITION_KEY)
        .agg(count("*").alias("records"), F.sum(value_bytes()).alias("value_bytes"))
        .withColumn(
            "batch_bytes", F.sum("value_bytes").over(Window.partitionBy("batch_no"))
        )
        .groupBy(*PARTITION_KEY)
        .agg(
            F.sum("records").alias("records"),
            F.sum("value_bytes").alias("value_bytes"),
            count("*").alias("batches"),
            F.max("batch_bytes").alias("max_batch_bytes"),
        )
    )
