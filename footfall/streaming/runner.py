"""Start, drain and stop streaming queries that write micro-batches to ledger tables."""

import logging
import threading
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.sinks.ledger import Reducer, Ledger
from footfall.sinks.live_tables import KeyedTable, Partitioning, partition_by_date
from footfall.storage import Folder, new_folder

logger = logging.getLogger(__name__)

REFRESH_INTERVAL = timedelta(seconds=3)

STREAM_DEFAULTS = {
    # Use RocksDB because state without a TTL eventually outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A batch is only cached for seconds, and compressing it takes as long as decoding and writing it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Even a small batch writes to many date partitions, so keep AQE from coalescing it into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}

# Starting a query temporarily changes the session config, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """A micro-batch. A replayed batch has the same ``rows``, ``number`` and ``key``.

    ``number`` increases over the lifetime of the job's tables; ``key`` is unique across all jobs.
    """

    rows: DataFrame
    number: int
    key: str


class TriggeredStream(ABC):
    """A stream that runs with either a processing-time or an available-now trigger."""

    interval: timedelta

    def start(self) -> StreamingQuery:
        """Start the query in the background, triggering one micro-batch per ``interval``."""
        interval_ms = self.interval // timedelta(milliseconds=1)
        return self._start(processingTime=f"{interval_ms} milliseconds")

    def catch_up(self) -> Self:
        """Process all available data, in as many batches as the source rate limit requires, then stop."""
        self._start(availableNow=True).awaitTermination()
        return self

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the contents of the stream's main output table."""

    @abstractmethod
    def _start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, passing ``trigger`` to ``DataStreamWriter.trigger``."""


@dataclass(frozen=True)
class StreamJob(TriggeredStream):
    """A streaming DataFrame with its batch writer and output tables. The first table is the main one.

    A ``stateful`` job needs the state in its checkpoint to resume writing to its tables. ``read_result``
    reads the main table when it is stored elsewhere.
    """

    stream: DataFrame
    write_batch: Callable[[Batch], None]
    tables: Mapping[str, Ledger]
    checkpoint_dir: str
    interval: timedelta = REFRESH_INTERVAL
    stateful: bool = False
    read_result: Callable[[], DataFrame] | None = None

    def start(self) -> StreamingQuery:
        self.publish()
        return super().start()

    def catch_up(self) -> Self:
        super().catch_up().publish()
        return self

    def publish(self) -> None:
        """Publish any batches that have been written to the tables but are not yet visible."""
        for table in self.tables.values():
            table.publish()

    def result(self) -> DataFrame:
        return (self.read_result or next(iter(self.tables.values())).read)()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        first_batch_no, run_id = self._identity()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = Batch(batch_df, first_batch_no + batch_id, f"{run_id}-{batch_id}")
            start_time = time.monotonic()
            self.write_batch(batch)
            logger.info(
                "batch %d written in %.1f s",
                batch.number,
                time.monotonic() - start_time,
            )

        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _QUERY_START_LOCK, _temporary_defaults(
            self.stream.sparkSession, STREAM_DEFAULTS
        ):
            return writer.start(checkpointLocation=f"{self.checkpoint_dir}/stream")

    def _identity(self) -> tuple[int, str]:
        """Return the checkpoint's first batch number and run ID, persisting both on first use.

        Spark restarts batch IDs at 0 for every new checkpoint. Without this offset, tables that outlive
        a checkpoint would treat the new batches as replays and skip them.
        """
        folder = Folder(self.stream.sparkSession, self.checkpoint_dir)
        next_batch_no = max(
            (table.next_batch_no() for table in self.tables.values()), default=0
        )
        if (
            self.stateful
            and next_batch_no
            and not folder.has(f"stream/offsets/{next_batch_no - 1}")
        ):
            raise RuntimeError(
                f"{', '.join(self.tables)} was built with state that {self.checkpoint_dir} does not hold; "
                "restore the checkpoint, or rebuild the table in a new folder"
            )
        if not folder.matching("run-*"):
            folder.write_text(f"run-{next_batch_no}-{uuid.uuid4().hex}", "")
        _, first_batch_no, run_id = folder.matching("run-*")[0].rsplit("-", 2)
        return int(first_batch_no), run_id


def job_folder(stream: DataFrame, output_dir: str | None, name: str) -> str:
    """Return the directory for a job's tables and checkpoint: ``output_dir`` if set, otherwise a new shared one."""
    return output_dir or new_folder(stream.sparkSession, name)


def checkpoint_folder(output_dir: str, name: str) -> str:
    return f"{output_dir}/_checkpoints/{name}"


def table_job(
    stream: DataFrame,
    output_dir: str | None,
    name: str,
    schema: str,
    fold: Reducer,
    reduce_batch: Callable[[DataFrame], DataFrame] | None = None,
    partitioning: Partitioning | None = None,
    stateful: bool = False,
    **table_options,
) -> StreamJob:
    """Build a job that maintains a single ``KeyedTable``, partitioned by ``event_date`` by default.

    ``reduce_batch`` reduces each micro-batch to ledger entries and defaults to ``fold``.
    """
    output_dir = job_folder(stream, output_dir, name)
    table = KeyedTable(
        stream.sparkSession,
        output_dir,
        name,
        schema,
        fold,
        partitioning or partition_by_date(),
        **table_options,
    )

    def write_batch(batch: Batch) -> None:
        if (
            not table.write((reduce_batch or fold)(batch.rows), batch.number)
            and stateful
        ):
            # Stateful operators only commit state when the batch is evaluated, so force evaluation on a replay.
            batch.rows.write.format("noop").mode("append").save()

    return StreamJob(
        stream,
        write_batch,
        {name: table},
        checkpoint_folder(output_dir, name),
        stateful=stateful,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a batch and unpersist on exit, even if the batch fails."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def write_concurrently(
    batch: Batch, entries_by_table: Mapping[Ledger, DataFrame]
) -> None:
    """Write a batch's entries to several tables concurrently, since small writes are latency-bound, not CPU-bound."""
    spark = batch.rows.sparkSession
    with ThreadPoolExecutor(len(entries_by_table)) as pool:
        # Each thread inherits its own copy of the query's job group, so stopping the query also cancels its write.
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(table.write), entries, batch.number
            )
            for table, entries in entries_by_table.items()
        ]
    for future in futures:
        future.result()


def stop_gracefully(
    query: StreamingQuery, timeout: timedelta = timedelta(minutes=5)
) -> None:
    """Wait up to ``timeout`` for the current batch, then stop the query. Interrupted work is replayed on restart."""

    def get_progress_timestamp() -> str | None:
        return query.lastProgress and query.lastProgress["timestamp"]

    deadline = time.monotonic() + timeout.total_seconds()
    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        if time.monotonic() > deadline:
            break
        time.sleep(0.05)
    query.stop()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not set on the session, so a query started in the block inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
