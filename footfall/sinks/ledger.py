"""Parquet tables with exactly-once micro-batch writes.

Each batch appends one directory of entries, which becomes visible only after Spark commits it::

    <table>/batch=17/       the entries of batch 17
    <table>/batches=0_15/   the compacted entries of batches 0 to 15; supersedes their directories

Committed data is immutable. Batch writes are therefore atomic, a replayed batch is detected by its
batch number, and write cost scales with the size of the batch rather than the size of the table.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.bounded import create_local_dataframe
from footfall.storage import Folder

# Aggregates entries into one row per key. Must preserve the schema and be safe to reapply to its own output.
Reducer = Callable[[DataFrame], DataFrame]

COMPACT_EVERY = 16

_COMMIT_MARKER = "_SUCCESS"
_SEED_BATCH_NO = -1


def sum_by_key(keys: Sequence[str]) -> Reducer:
    """Return a reducer for additive upserts that sums all non-key columns per key. Null is a valid key."""

    def sum_measures(df: DataFrame) -> DataFrame:
        measures = [name for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))

    return sum_measures


class Ledger:
    """A single-writer table that is keyed if a ``fold`` reducer is given and append-only otherwise.

    A keyed table uses tiered compaction: every ``compact_every`` batches are merged into one directory,
    every ``compact_every`` of those are merged again, and so on. The number of directories per read and
    of rewrites per entry therefore grows only logarithmically with the number of batches.

    ``index`` defines bigint columns that are derived from each entry and stored with it. Compacted
    files are sorted by these columns, so filters on them benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Reducer | None = None,
        index: Mapping[str, Column] | None = None,
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.schema = schema
        self.fold = fold
        self.index = dict(index or {})
        self.compact_every = compact_every
        self._folder = Folder(spark, path)
        # Maps each directory and note written by this instance to its batch range.
        self._written: dict[str, range] = {}

    def seed(self, df: DataFrame) -> None:
        """Initialize a new table from ``df``. Does nothing if the table already has a commit."""
        if not self._committed():
            self._commit(df, _single_batch_range(_SEED_BATCH_NO))

    def write(
        self, entries_df: DataFrame, batch_no: int, note: str | None = None
    ) -> bool:
        """Append a batch's entries, or return False without writing if the batch is already committed.

        The optional ``note`` is committed atomically with the entries.
        """
        batch_range = _single_batch_range(batch_no)
        if self._folder.has(f"{_format_batch_folder(batch_range)}/{_COMMIT_MARKER}"):
            return False
        if self.fold and batch_no > 0 and batch_no % self.compact_every == 0:
            self._compact(before=batch_no)
        if note is not None:
            self._folder.write_text(f"_notes/{batch_no}", note)
            self._written[f"_notes/{batch_no}"] = batch_range
        self._commit(entries_df, batch_range)
        return True

    def batch(self, batch_no: int) -> DataFrame:
        """Return the entries of a single batch."""
        return self._load([_single_batch_range(batch_no)])

    def entries(self, before: int | None = None, where: str = "true") -> DataFrame:
        """Return entries matching the index predicate ``where``, optionally as of the start of batch ``before``."""
        return self._load(self._current(before), where)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the table's rows, applying the reducer if there is one."""
        return self._folded(self.entries(before))

    def publish(self) -> None:
        """Refresh the published copy for external readers. Only tables in ``live_tables`` have one."""

    def next_batch_no(self) -> int:
        """Return the first batch number after all committed batches."""
        return max((batches.stop for batches in self._committed()), default=0)

    def last_note(self) -> str | None:
        """Return the latest batch's note, or None if it has none."""
        latest_batch_no = max(
            (batches.start for batches in self._committed() if len(batches) == 1),
            default=_SEED_BATCH_NO,
        )
        note_path = f"_notes/{latest_batch_no}"
        return (
            self._folder.read_text(note_path) if self._folder.has(note_path) else None
        )

    def _compact(self, before: int) -> None:
        """Compact the largest aligned batch range ending at ``before`` whose size is a power of ``compact_every``.

        Superseded directories are deleted only if this instance wrote them, and only after
        ``compact_every**2`` batches. This retention period lets in-flight reads finish.
        """
        range_size = self.compact_every
        while before % (range_size * self.compact_every) == 0:
            range_size *= self.compact_every
        target_range, active_ranges = range(before - range_size, before), self._current(
            before
        )
        if target_range not in active_ranges:
            df = self.fold(
                self._load(
                    [
                        batches
                        for batches in active_ranges
                        if batches.start in target_range
                    ]
                )
            )
            self._commit(
                df.sortWithinPartitions(*self.index.values()) if self.index else df,
                target_range,
            )
        retention_cutoff = before - self.compact_every**2
        active_ranges = self._current(retention_cutoff)
        self._remove_written(
            lambda batches: batches.stop <= retention_cutoff
            and batches not in active_ranges
        )

    def _remove_written(self, is_obsolete: Callable[[range], bool]) -> None:
        for name, batches in list(self._written.items()):
            if is_obsolete(batches):
                self._folder.remove(name)
                del self._written[name]

    def _folded(self, entries_df: DataFrame) -> DataFrame:
        return (
            self.fold(entries_df).select(*entries_df.columns)
            if self.fold
            else entries_df
        )

    def _current(self, before: int | None) -> list[range]:
        """Return the committed batch ranges that have not been superseded by compaction."""
        active_ranges: list[range] = []
        for batches in sorted(
            self._committed(), key=lambda batches: (batches.start, -batches.stop)
        ):
            if (before is None or batches.stop <= before) and not (
                active_ranges and batches.start in active_ranges[-1]
            ):
                active_ranges.append(batches)
        return active_ranges

    def _committed(self) -> list[range]:
        return [
            _parse_batch_folder(marker.split("/")[-2])
            for marker in self._folder.matching(f"batch*=*/{_COMMIT_MARKER}")
        ]

    def _load(self, batch_ranges: Sequence[range], where: str = "true") -> DataFrame:
        if not batch_ranges:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            ", ".join([self.schema, *(f"{name} bigint" for name in self.index)])
        )
        stored_df = reader.parquet(
            *(
                self._folder.child(_format_batch_folder(batches))
                for batches in batch_ranges
            )
        )
        return stored_df.filter(where).drop(*self.index)

    def _commit(self, df: DataFrame, batches: range) -> None:
        """Write a batch directory, overwriting any partial output from a failed attempt."""
        writer = (
            df.to(StructType.fromDDL(self.schema))
            .withColumns(self.index)
            .write.mode("overwrite")
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self._folder.child(_format_batch_folder(batches)))
        self._written[_format_batch_folder(batches)] = batches


def _single_batch_range(batch_no: int) -> range:
    return range(batch_no, batch_no + 1)


def _format_batch_folder(batches: range) -> str:
    return (
        f"batch={batches[0]}"
        if len(batches) == 1
        else f"batches={batches[0]}_{batches[-1]}"
    )


def _parse_batch_folder(name: str) -> range:
    bounds = name.partition("=")[2].split("_")
    return range(int(bounds[0]), int(bounds[-1]) + 1)
