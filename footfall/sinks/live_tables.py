"""Streaming output tables that any Parquet reader can query while the job is running.

::

    <output>/<name>/event_date=2024-05-09/   the published table, partitioned by e.g. date
    <output>/_ledgers/<name>/                its ledger, which only the job reads

A batch is first committed to the ledger and then published to the affected partitions.
Publishing is idempotent, so the next publish repairs any partial output left by a crash.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from footfall.sinks.files import collect_partition_names, rewrite_partitions
from footfall.sinks.ledger import COMPACT_EVERY, Reducer, Ledger
from footfall.storage import Folder

# The partition column's name and the expression that derives it from a row's key.
Partitioning = tuple[str, Column]

# Almost every batch touches all partitions of a hash-partitioned table, so publish it less often.
HASHED_PUBLISH_EVERY = 100

_PUBLISHED_MARKER = "_published"


def partition_by_date(
    time_column: str = "event_date", name: str = "event_date"
) -> Partitioning:
    return name, col(time_column).cast("date")


def partition_by_hash(key_column: str, num_buckets: int = 16) -> Partitioning:
    return "bucket", pmod(F.hash(key_column), lit(num_buckets))


def ledger_folder(output_dir: str, name: str) -> str:
    return f"{output_dir}/_ledgers/{name}"


class _LiveTable(Ledger):
    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        schema: str,
        **ledger_options,
    ):
        super().__init__(
            spark, ledger_folder(output_dir, name), schema, **ledger_options
        )
        self.path = f"{output_dir}/{name}"

    def _published_before(self) -> int | None:
        """Return N such that exactly the batches below N are published, or None if unknown."""
        marker = (
            self._folder.read_text(_PUBLISHED_MARKER)
            if self._folder.has(_PUBLISHED_MARKER)
            else ""
        )
        return int(marker) if marker.endswith("\n") else None

    def _mark_published(self, before: int | None) -> None:
        self._folder.write_text(
            _PUBLISHED_MARKER, "" if before is None else f"{before}\n"
        )


class KeyedTable(_LiveTable):
    """A table with one row per key that rewrites its changed partitions every ``publish_every`` batches.

    ``view`` transforms the reduced entries into the published rows. Set ``shrinks`` if keys can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        schema: str,
        fold: Reducer,
        partitioning: Partitioning,
        view: Callable[[DataFrame], DataFrame] = lambda df: df,
        shrinks: bool = False,
        publish_every: int = 1,
        index: Mapping[str, Column] | None = None,
        compact_every: int = COMPACT_EVERY,
    ):
        index = {**(index or {}), "partition_hash": xxhash64(partitioning[1])}
        super().__init__(
            spark,
            output_dir,
            name,
            schema,
            fold=fold,
            index=index,
            compact_every=compact_every,
        )
        self.column, self.partition = partitioning
        self.view = view
        self.shrinks = shrinks
        self.publish_every = publish_every

    def write(
        self, entries_df: DataFrame, batch_no: int, note: str | None = None
    ) -> bool:
        is_new = super().write(entries_df, batch_no, note)
        if batch_no % self.publish_every == 0:
            self.publish()
        return is_new

    def read(self, before: int | None = None) -> DataFrame:
        return self.view(super().read(before))

    def publish(self, full_refresh: bool = False) -> None:
        """Rewrite the changed partitions, or all of them with ``full_refresh`` (e.g. after the view changes)."""
        active_ranges = self._current(None)
        published_before = None if full_refresh else self._published_before()
        pending_ranges = (
            active_ranges if published_before is None else self._since(published_before)
        )
        if not pending_ranges:
            return
        changed_df = self._load(pending_ranges).withColumn(self.column, self.partition)
        predicate = "true"
        if pending_ranges != active_ranges:
            hashes = [
                str(row[0])
                for row in changed_df.select(self.index["partition_hash"])
                .distinct()
                .collect()
            ]
            predicate = f"partition_hash IN ({', '.join(hashes)})" if hashes else None
        if predicate:
            df = self.view(
                self._folded(self._load(active_ranges, predicate))
            ).withColumn(self.column, self.partition)
            possibly_empty_partitions = (
                collect_partition_names(changed_df, self.column) if self.shrinks else ()
            )
            rewrite_partitions(df, self.path, self.column, possibly_empty_partitions)
        self._mark_published(active_ranges[-1].stop)

    def _since(self, first_batch_no: int) -> list[range]:
        return [
            batches
            for batches in self._committed()
            if len(batches) == 1 and batches.start >= first_batch_no
        ]

    def _remove_written(self, is_obsolete: Callable[[range], bool]) -> None:
        """Delete obsolete batch directories only once published, as they identify the changed partitions."""
        published_before = self._published_before() or 0
        super()._remove_written(
            lambda batches: batches.stop <= published_before and is_obsolete(batches)
        )


class AppendOnlyTable(_LiveTable):
    """An append-only table whose innermost partition column, ``run``, groups consecutive batches.

    Each batch appends its files to the current run. When a run ends, or an append may have been
    interrupted, the run is rewritten from the ledger into a few compacted files. The ledger then deletes
    what it wrote for the completed run, so it does not grow with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        schema: str,
        partitioning: Partitioning | None = None,
        batches_per_run: int = COMPACT_EVERY**2,
    ):
        super().__init__(spark, output_dir, name, schema)
        self.partitions = dict([partitioning] if partitioning else [])
        self.batches_per_run = batches_per_run

    def write(
        self, entries_df: DataFrame, batch_no: int, note: str | None = None
    ) -> bool:
        run_batches = self._latest_run()
        starts_new_run = run_batches and self._run_no(batch_no) > self._run_no(
            run_batches[0].start
        )
        if starts_new_run:
            self._put(run_batches, "overwrite")
        is_new = super().write(entries_df, batch_no, note)
        if starts_new_run:
            self._remove_written(lambda batches: batches.stop <= batch_no)
        self.publish()
        return is_new

    def read(self) -> DataFrame:
        """Read the published rows from the table's root directory."""
        empty_df = self._load([])
        if not Folder(self.spark, self.path).has("."):
            return empty_df
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*empty_df.columns)
        )

    def publish(self) -> None:
        run_batches = self._latest_run()
        published_before = self._published_before()
        if len(run_batches) > 1 and published_before == run_batches[-2].stop:
            self._put(run_batches[-1:], "append")
        elif run_batches and published_before != run_batches[-1].stop:
            self._put(run_batches, "overwrite")

    def _latest_run(self) -> list[range]:
        batch_ranges = self._current(None)
        return [
            batch
            for batch in batch_ranges
            if self._run_no(batch.start) == self._run_no(batch_ranges[-1].start)
        ]

    def _run_no(self, batch_no: int) -> int:
        return batch_no // self.batches_per_run

    def _put(self, batch_ranges: list[range], mode: str) -> None:
        last_batch_no = batch_ranges[-1].start
        df = self._load(batch_ranges).withColumns(
            {**self.partitions, "run": lit(self._run_no(last_batch_no))}
        )
        writer = (
            df.hint("rebalance", *self.partitions)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
        )
        # A separate attempt ID prevents this write from committing task output left by a killed write.
        writer.option("mapreduce.job.application.attempt.id", last_batch_no % 2**31)
        self._mark_published(None)
        writer.partitionBy(*self.partitions, "run").parquet(self.path)
        self._mark_published(last_batch_no + 1)
