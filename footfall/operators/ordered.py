"""Skew-tolerant running aggregates and lag/lead, for keys too large for one task.

A window partitioned by key sends all of the key's rows to one task. Here the sort order is split
into blocks, such as time or offset ranges, and the window is partitioned by key and block. The
contribution of the other blocks is computed from one summary row per block and prepended to each
block as a carry-in row. The only window partitioned by key alone runs over those summaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    collect_list,
    desc,
    get,
    lit,
    rand,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from footfall.operators.bounded import bounded_sample
from footfall.storage import materialize

# Sample size for detecting skewed blocks: rows per shuffle partition, and the overall cap.
SAMPLES_PER_TASK, MAX_SAMPLES = 32, 100_000
SKEW_SAMPLES = 4


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``.

    ``combine`` must be able to merge its own partial results, as ``sum``, ``min`` and ``max`` can.
    The frame starts at the key's first row, or at its last if ``backward``, and includes the current
    row if ``inclusive``.
    """

    combine: Callable[[Column | str], Column]
    value: Column
    backward: bool = False
    inclusive: bool = True

    def direction(self, col_name: str) -> Column:
        return desc(col_name) if self.backward else asc(col_name)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    tasks: int | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per measure, partitioned by ``keys`` and sorted by ``order_by`` (nulls first).

    ``block`` must be non-decreasing in the sort order. Null keys form their own group. ``tasks`` sets
    the number of shuffle partitions; if it is omitted, Spark chooses.
    """
    rows = rows.withColumns({"_block": block, "_is_row": lit(True)})
    temp_aggs = {f"_{name}": measure for name, measure in measures.items()}

    def cross_block_window(measure: RunningAggregate) -> WindowSpec:
        by_key = Window.partitionBy(*keys).orderBy(measure.direction("_block"))
        return by_key.rowsBetween(Window.unboundedPreceding, -1)

    def in_block_window(measure: RunningAggregate) -> WindowSpec:
        by_block = Window.partitionBy(*keys, "_block").orderBy(
            "_is_row", *map(measure.direction, order_by)
        )
        return by_block.rowsBetween(
            Window.unboundedPreceding, 0 if measure.inclusive else -1
        )

    carry_in_rows = (
        rows.groupBy(*keys, "_block")
        .agg(*(m.combine(m.value).alias(col) for col, m in temp_aggs.items()))
        .withColumns(
            {
                col: m.combine(col).over(cross_block_window(m))
                for col, m in temp_aggs.items()
            }
        )
        .dropna("all", subset=list(temp_aggs))
        .withColumn("_is_row", lit(False))
    )
    combined = rows.unionByName(carry_in_rows, allowMissingColumns=True)
    shuffled = (
        combined.repartition(tasks, *keys, "_block")
        if tasks
        else combined.repartition(*keys, "_block")
    )
    # Aggregate inputs often duplicate existing columns, so compute them after the shuffle.
    return (
        shuffled.withColumns(
            {
                col: when(F.col("_is_row"), m.value).otherwise(F.col(col))
                for col, m in temp_aggs.items()
            }
        )
        .withColumns(
            {
                name: m.combine(f"_{name}").over(in_block_window(m))
                for name, m in measures.items()
            }
        )
        .filter("_is_row")
        .drop("_block", "_is_row", *temp_aggs)
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], block: Column
) -> DataFrame:
    """Add ``previous``: a struct of the ``order_by`` columns of the key's preceding row; null for the first row."""
    return with_running_aggregates(
        rows,
        keys,
        order_by,
        block,
        previous=RunningAggregate(F.max, struct(*order_by), inclusive=False),
    )


def with_next(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], block: Column
) -> DataFrame:
    """Add ``next``: a struct of the ``order_by`` columns of the key's following row; null for the last row."""
    lead_agg = RunningAggregate(
        F.min, struct(*order_by), backward=True, inclusive=False
    )
    return with_running_aggregates(rows, keys, order_by, block, next=lead_agg)


def with_row_index(rows: DataFrame, index_col: str) -> DataFrame:
    """Add a contiguous zero-based index in hash order. ``rows`` is expected to be distinct."""
    hashed = rows.withColumn("_lot", xxhash64(*rows.columns))
    hash_bucket = shiftright("_lot", 52)
    counted = with_running_aggregates(
        hashed,
        [],
        ["_lot", *rows.columns],
        hash_bucket,
        _count=RunningAggregate(F.sum, lit(1)),
    )
    return counted.select(*rows.columns, (F.col("_count") - 1).alias(index_col))


def split_skewed_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], block: Column
) -> DataFrame:
    """Add ``part``, an index that splits each skewed block into smaller ranges in ``order_by`` order.

    It is null in other blocks. Range boundaries come from a bounded sample and only affect partitioning.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_samples = min(SAMPLES_PER_TASK * tasks, MAX_SAMPLES)
    sort_key = struct(*order_by)
    keyed = rows.withColumn("_where", struct(*keys, block.alias("block")))
    sample = bounded_sample(
        keyed.select("_where", sort_key.alias("cut")), n_samples, rand(0)
    )
    boundaries = sample.groupBy("_where").agg(
        sort_array(collect_list("cut")).alias("_cuts")
    )
    boundaries = materialize(
        boundaries.filter(size("_cuts") >= SKEW_SAMPLES), "block-cuts"
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(
            get("_cuts", index + stride - 1) <= sort_key, index + stride
        ).otherwise(index)

    strides = lit([2**power for power in reversed(range(n_samples.bit_length()))])
    part = when(
        F.col("_cuts").isNotNull(), aggregate(strides, lit(0), binary_search_step)
    )
    return keyed.join(broadcast(boundaries), "_where", "left").select(
        *rows.columns, part.alias("part")
    )
