"""Sources for a partitioned record log, read from Kafka or from archived Parquet files.

Both produce a stream with the columns of ``schemas.RECORD_SCHEMA``.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit, try_element_at, when

from footfall.operators.bounded import collect_at_most
from footfall.operators.offsets import offset_ranges
from footfall.schemas import PARTITION_KEY, RECORD_SCHEMA
from footfall.sources.tables import (
    MAX_FILE_BYTES_PER_BATCH,
    repartition_for_parsing,
    stream_parquet,
)
from footfall.storage import Folder, new_folder

# Maps (topic, partition) to an offset.
Positions = dict[tuple[str, int], int]

# Maps (topic, partition) to the range from its earliest offset to its end offset.
OffsetRanges = dict[tuple[str, int], range]

# Positions are held in driver memory, as in Spark's Kafka source. No consumer comes close to this limit.
MAX_PARTITIONS = 1_000_000

# The offset range of a hot Kafka partition is split into tasks of this many records.
MAX_RECORDS_PER_TASK = 20_000

_KAFKA_EARLIEST = -2


class RecordLog(Protocol):
    topics: Sequence[str]
    default_reset: ClassVar[str]

    def stream(
        self, spark: SparkSession, start_offsets: Positions | None = None
    ) -> DataFrame:
        """Stream records from ``start_offsets``. Partitions discovered later are read from the beginning."""

    def extents(self, spark: SparkSession, settled: Positions) -> OffsetRanges:
        """Return each partition's available offset range. Records before the ``settled`` offsets may be ignored."""


@dataclass(frozen=True)
class FileLog:
    """A record log archived as Parquet, optionally filtered to ``topics``.

    Batch size is limited by ``max_files_per_batch`` if set, otherwise by ``max_bytes_per_batch``. However,
    a saved position implies that all earlier records have been read. Unless ``in_offset_order`` is set, a
    stream with start offsets therefore reads all pending files at once, and the consumer splits them into
    batches by offset. Files may arrive late, so positions are not reset.
    """

    path: str
    topics: Sequence[str] = ()
    max_files_per_batch: int | None = None
    in_offset_order: bool = False
    max_bytes_per_batch: int = MAX_FILE_BYTES_PER_BATCH
    default_reset: ClassVar[str] = "keep"

    def stream(
        self, spark: SparkSession, start_offsets: Positions | None = None
    ) -> DataFrame:
        batch_by_file = start_offsets is None or self.in_offset_order
        max_bytes, max_files = (
            (self.max_bytes_per_batch, self.max_files_per_batch)
            if batch_by_file
            else (None, None)
        )
        records = filter_by_topics(
            stream_parquet(spark, self.path, RECORD_SCHEMA, max_bytes, max_files),
            self.topics,
        )
        return repartition_for_parsing(
            filter_from_positions(records, start_offsets or {}),
            self._scan(spark),
            max_files,
        )

    def extents(self, spark: SparkSession, settled: Positions) -> OffsetRanges:
        ranges = collect_at_most(
            offset_ranges(filter_from_positions(self._scan(spark), settled)),
            MAX_PARTITIONS,
        )
        return {
            (row.topic, row.partition_id): range(row.from_offset, row.until_offset)
            for row in ranges
        }

    def _scan(self, spark: SparkSession) -> DataFrame:
        return filter_by_topics(
            spark.read.schema(RECORD_SCHEMA).parquet(self.path), self.topics
        )


@dataclass(frozen=True)
class KafkaLog:
    """A record log backed by Kafka topics. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    Brokers reject out-of-range offsets, so consumers reset them to the nearest available offset.
    """

    brokers: str
    topics: Sequence[str]
    max_records_per_batch: int = 1_000_000
    options: Mapping[str, str] = field(default_factory=dict)
    default_reset: ClassVar[str] = "nearest"

    def source_options(self, start_offsets: Positions | None = None) -> dict[str, str]:
        """Build Spark's Kafka source options. Without ``start_offsets``, a new stream starts at the latest offsets."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(self.topics),
            "maxOffsetsPerTrigger": str(self.max_records_per_batch),
            "maxRecordsPerPartition": str(MAX_RECORDS_PER_TASK),
            "startingOffsets": "latest",
            **self.options,
        }
        if start_offsets:
            # Offset 0 means "earliest", even after broker retention has deleted the oldest records.
            offsets = {
                partition: offset or _KAFKA_EARLIEST
                for partition, offset in start_offsets.items()
            }
            options["startingOffsets"] = json.dumps(to_kafka_offsets(offsets))
        return options

    def stream(
        self, spark: SparkSession, start_offsets: Positions | None = None
    ) -> DataFrame:
        return from_kafka_columns(self._load(spark, self.source_options(start_offsets)))

    def extents(self, spark: SparkSession, settled: Positions) -> OffsetRanges:
        earliest = self._offsets_at(spark, "earliest")
        latest = self._offsets_at(spark, "latest")
        return {
            partition: range(earliest.get(partition, 0), end_offset)
            for partition, end_offset in latest.items()
        }

    def _offsets_at(self, spark: SparkSession, offset_spec: str) -> Positions:
        """Fetch broker offsets by starting a minimal stream and reading the initial offsets from its checkpoint."""
        records = self._load(
            spark,
            {
                **self.source_options(),
                "startingOffsets": offset_spec,
                "maxOffsetsPerTrigger": "1",
            },
        )
        checkpoint = Folder(spark, new_folder(spark, "log-extents"))
        probe_query = records.writeStream.format("noop").start(
            checkpointLocation=checkpoint.path
        )
        while not checkpoint.has("sources/0/0") and not probe_query.awaitTermination(1):
            continue
        probe_query.stop()
        return from_kafka_offsets(
            json.loads(checkpoint.read_text("sources/0/0").splitlines()[-1])
        )

    @staticmethod
    def _load(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
        return spark.readStream.format("kafka").options(**options).load()


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Rename and cast the columns of Spark's Kafka source to match ``schemas.RECORD_SCHEMA``."""
    return kafka_df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("timestamp").cast("timestamp_ntz").alias("record_time"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("record_value"),
    )


def filter_by_topics(df: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the given topics, or return all rows if ``topics`` is empty."""
    return df.filter(col("topic").isin(*topics)) if topics else df


def collect_positions(partitions_df: DataFrame, offset_col: Column) -> Positions:
    """Collect ``offset_col`` from a DataFrame with one row per topic partition."""
    rows = collect_at_most(
        partitions_df.select(*PARTITION_KEY, offset_col), MAX_PARTITIONS
    )
    return {(topic, partition): offset for topic, partition, offset in rows}


def to_kafka_offsets(positions: Positions) -> dict[str, dict[str, int]]:
    """Convert positions to the nested structure that Spark uses for Kafka offsets in JSON."""
    offsets_by_topic: dict[str, dict[str, int]] = {}
    for (topic, partition), offset in positions.items():
        offsets_by_topic.setdefault(topic, {})[str(partition)] = offset
    return offsets_by_topic


def from_kafka_offsets(offsets_by_topic: Mapping[str, Mapping[str, int]]) -> Positions:
    """Convert nested Kafka offsets to positions. Inverse of ``to_kafka_offsets``."""
    return {
        (topic, int(partition)): offset
        for topic, offsets in offsets_by_topic.items()
        for partition, offset in offsets.items()
    }


def filter_from_positions(records: DataFrame, start_offsets: Positions) -> DataFrame:
    """Keep records at or after ``start_offsets``. Partitions without a start offset are kept in full.

    Each topic's minimum start offset is a separate filter, so Parquet predicate pushdown can skip old data.
    """
    partition = col("partition_id")
    offset = col("record_offset")
    for topic, offsets in to_kafka_offsets(start_offsets).items():
        in_topic = col("topic") == topic
        has_start_offset = in_topic & partition.isin(*map(int, offsets))
        offsets_by_partition = from_json(
            lit(json.dumps(offsets)), "map<string, bigint>"
        )
        start_offset = when(
            in_topic, try_element_at(offsets_by_partition, partition.cast("string"))
        )
        records = records.filter(~has_start_offset | (offset >= min(offsets.values())))
        records = records.filter(offset >= coalesce(start_offset, offset))
    return records
