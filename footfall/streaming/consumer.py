"""A consumer that commits offsets to the offset store instead of a Spark checkpoint.

This lets other tools inspect and change the offsets, and lets a job restart from its tables alone.
"""

import json
import logging
from collections.abc import Callable, Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from footfall.operators.bounded import collect_at_most, create_local_dataframe
from footfall.operators.offsets import offset_ranges, value_bytes, assign_batch_steps
from footfall.sinks.ledger import Ledger
from footfall.sinks.offset_store import OffsetStore
from footfall.sources.logs import (
    MAX_PARTITIONS,
    Positions,
    RecordLog,
    to_kafka_offsets,
    filter_from_positions,
    from_kafka_offsets,
)
from footfall.sources.tables import repartition_for_parsing
from footfall.storage import Folder, new_folder
from footfall.streaming.runner import Batch, StreamJob

logger = logging.getLogger(__name__)

MAX_BATCH_BYTES = 2**30
MAX_BATCH_RECORDS = 10_000_000

# Where to start when the stored offset is out of range: at that offset anyway, at the nearest log boundary,
# at the log start, or at the log end. Partitions with no stored offset start at the end, except under "earliest".
OFFSET_RESET_POLICIES = ("keep", "nearest", "earliest", "latest")

# Builds a table's entries from a batch's records and batch number.
EntryBuilder = Callable[[DataFrame, int], DataFrame]


def classify_position(position: int | None, offset_range: range) -> str:
    """Classify a position as ``unset``, ``expired``, ``ahead`` or ``valid`` given the partition's ``offset_range``."""
    if position is None:
        return "unset"
    return (
        "expired"
        if position < offset_range.start
        else "ahead" if position > offset_range.stop else "valid"
    )


def start_offset(position: int | None, offset_range: range, reset: str) -> int:
    """Return the starting offset under the ``reset`` policy, one of ``OFFSET_RESET_POLICIES``."""
    state = classify_position(position, offset_range)
    if state == "valid" or (reset == "keep" and state != "unset"):
        return position
    return (
        offset_range.start
        if reset == "earliest" or (reset, state) == ("nearest", "expired")
        else offset_range.stop
    )


class Consumer:
    """Tracks a consumer group's offsets and keeps them consistent with the target table.

    Each batch is written to the table with its end offsets as commit metadata before the offset store
    is updated. After a crash between the two writes, the metadata shows that the store is stale.
    Consuming never rewinds an offset, even if records with lower offsets arrive late.

    If ``rewindable`` is set, externally rewound offsets are honored. Otherwise the table never
    receives a record twice. ``reset`` defaults to the log's default reset policy.
    """

    def __init__(
        self,
        log: RecordLog,
        store: OffsetStore,
        group: str,
        table: Ledger,
        rewindable: bool,
        reset: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ):
        reset = reset or log.default_reset
        if reset not in OFFSET_RESET_POLICIES:
            raise ValueError(f"the reset rule must be one of {OFFSET_RESET_POLICIES}")
        self.log = log
        self.store = store
        self.group = group
        self.table = table
        self.max_batch_bytes = max_batch_bytes
        self._stored = store.load(group, log.topics)
        self._recover(rewindable)
        log_ranges = log.extents(
            store.spark, settled=self._stored if reset == "keep" else {}
        )
        self._reached = {
            key: start_offset(self._stored.get(key), bounds, reset)
            for key, bounds in log_ranges.items()
        }
        if reset != "keep":
            self._save_resets(log_ranges)

    def job(
        self, name: str, build_entries: EntryBuilder, interval: timedelta
    ) -> StreamJob:
        """Build a job that resumes from the stored offsets and processes any backlog in bounded batches."""

        def consume(batch: Batch) -> None:
            for records, ranges in self._bounded(batch.rows):
                batch_no = self.table.next_batch_no()
                self._report(batch_no, ranges)
                end_offsets = {
                    (row.topic, row.partition_id): row.until_offset for row in ranges
                }
                advanced_offsets = {
                    key: end
                    for key, end in end_offsets.items()
                    if end > self._reached.get(key, -1)
                }
                self._commit(
                    build_entries(records, batch_no),
                    batch_no,
                    self._reached | advanced_offsets,
                )

        missing_partition_offsets = {
            key: offset
            for key, offset in self._stored.items()
            if key not in self._reached
        }
        stream = filter_from_positions(
            self.log.stream(self.store.spark, self._reached), missing_partition_offsets
        )
        return StreamJob(
            stream,
            consume,
            {name: self.table},
            new_folder(self.store.spark, name),
            interval,
        )

    def _bounded(self, backlog: DataFrame) -> Iterator[tuple[DataFrame, list[Row]]]:
        """Yield batches within the byte and record limits, in offset order, each with its offset ranges.

        An oversized backlog is first staged to disk, partitioned by batch, to avoid rescanning it for each batch.
        """
        ranges = _collect_partition_stats(backlog)
        n_bytes = sum(row.bytes for row in ranges)
        n_records = sum(row.records for row in ranges)
        if n_bytes <= self.max_batch_bytes and n_records <= MAX_BATCH_RECORDS:
            yield from [(backlog, ranges)] if ranges else []
            return
        spark = backlog.sparkSession
        staging_dir = Folder(spark, new_folder(spark, "backlog"))
        batched_records = assign_batch_steps(
            backlog, self.max_batch_bytes, MAX_BATCH_RECORDS, total=(n_bytes, n_records)
        )
        batched_records.write.partitionBy("step").parquet(staging_dir.path)
        for step in sorted(
            int(path.rpartition("=")[2]) for path in staging_dir.matching("step=*")
        ):
            records = spark.read.schema(backlog.schema).parquet(
                staging_dir.child(f"step={step}")
            )
            yield repartition_for_parsing(records, records), _collect_partition_stats(
                records
            )
            staging_dir.remove(f"step={step}")

    def _report(self, batch_no: int, ranges: list[Row]) -> None:
        logger.info(
            "batch %d of %s: %d records",
            batch_no,
            self.group,
            sum(row.records for row in ranges),
        )
        for row in ranges:
            logger.info(
                "%s-%d: offsets [%d, %d)",
                row.topic,
                row.partition_id,
                row.from_offset,
                row.until_offset,
            )

    def _save_resets(self, log_ranges: dict[tuple[str, int], range]) -> None:
        reset_partitions = sorted(
            key
            for key, start in self._reached.items()
            if start != self._stored.get(key)
        )
        for key in reset_partitions:
            state = classify_position(self._stored.get(key), log_ranges[key])
            logger.warning(
                "%s-%d: the position of %s is %s; reset to %d",
                *key,
                self.group,
                state,
                self._reached[key],
            )
        if reset_partitions:
            empty_df = create_local_dataframe(self.store.spark, [], self.table.schema)
            self._commit(empty_df, self.table.next_batch_no(), self._reached)

    def _commit(
        self, entries: DataFrame, batch_no: int, end_offsets: Positions
    ) -> None:
        metadata = {
            "group": self.group,
            "from": to_kafka_offsets(self._stored),
            "to": to_kafka_offsets(end_offsets),
        }
        self.table.write(entries, batch_no, json.dumps(metadata))
        self._save(end_offsets)
        self._reached = end_offsets

    def _recover(self, rewindable: bool) -> None:
        metadata = json.loads(self.table.last_note() or "{}")
        if metadata.get("group") != self.group:
            return
        if rewindable and from_kafka_offsets(metadata["from"]) != self._stored:
            return
        end_offsets = from_kafka_offsets(metadata["to"])
        if unsaved := {
            key: offset
            for key, offset in end_offsets.items()
            if offset > self._stored.get(key, -1)
        }:
            self._save(unsaved)

    def _save(self, positions: Positions) -> None:
        self.store.save(self.group, positions)
        self._stored = {**self._stored, **positions}


def _collect_partition_stats(records: DataFrame) -> list[Row]:
    return collect_at_most(
        offset_ranges(records, bytes=F.sum(value_bytes())), MAX_PARTITIONS
    )
