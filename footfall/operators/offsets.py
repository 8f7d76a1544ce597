"""Operators on the offsets of a partitioned log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
)

from footfall.functions.times import floor_div
from footfall.operators.ordered import RunningAggregate, with_running_aggregates
from footfall.schemas import PARTITION_KEY

# Offsets are unique within a partition, so this caps the number of records per block.
OFFSETS_PER_BLOCK = 1 << 14

# Target block and task sizes for sorting full records. A record's size is its value size plus the overhead.
BYTES_PER_BLOCK, BYTES_PER_TASK = 2**23, 2**25
RECORD_OVERHEAD = 200


def offset_block(column_name: str = "record_offset") -> Column:
    """Return the ``operators.ordered`` block number for an offset or any other unique, increasing number."""
    return floor_div(col(column_name), OFFSETS_PER_BLOCK)


def offset_ranges(
    records: DataFrame, *group_by: str | Column, **aggregates: Column
) -> DataFrame:
    """Compute ``from_offset``, the exclusive ``until_offset``, ``records`` and ``aggregates`` per partition."""
    return records.groupBy(*PARTITION_KEY, *group_by).agg(
        F.min("record_offset").alias("from_offset"),
        (F.max("record_offset") + 1).alias("until_offset"),
        count("*").alias("records"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def with_record_counts_at_offset(
    query_offsets: DataFrame, records: DataFrame
) -> DataFrame:
    """Add ``records_below`` and ``records_from``: the partition's record counts below and at or above each offset.

    ``query_offsets`` has ``topic``, ``partition_id`` and a ``record_offset`` that need not match a record.
    Offsets have gaps, so the records must be counted. Before any shuffle they are packed into a bitmap,
    64 offsets per word, and the query rows are then sorted together with the bitmap words.
    """
    offset = col("record_offset")
    bitmap = col("_bits")
    word_idx = shiftright(offset, 6).alias("_word")
    bit_idx = offset.bitwiseAND(63).cast("int")

    def shift_to_bit(value: int) -> Column:
        return call_function("shiftleft", lit(value).cast("bigint"), bit_idx)

    bitmap_words = records.groupBy(*PARTITION_KEY, word_idx).agg(
        bit_or(shift_to_bit(1)).alias("_bits")
    )
    popcount = coalesce(bit_count(bitmap), lit(0))
    # A query row has a null bitmap, so it sorts just before the word that contains its offset.
    with_counts = with_running_aggregates(
        query_offsets.select("*", word_idx).unionByName(
            bitmap_words, allowMissingColumns=True
        ),
        PARTITION_KEY,
        ["_word", "_bits"],
        offset_block("_word"),
        earlier=RunningAggregate(F.sum, popcount),
        later=RunningAggregate(F.sum, popcount, backward=True),
        next=RunningAggregate(
            F.min, when(bitmap.isNotNull(), struct("_word", bitmap)), backward=True
        ),
    )
    word_bits = when(col("next._word") == col("_word"), col("next._bits")).otherwise(0)
    rank_in_word = bit_count(word_bits.bitwiseAND(bitwise_not(shift_to_bit(-1))))
    return with_counts.filter(bitmap.isNull()).select(
        *query_offsets.columns,
        (col("earlier") + rank_in_word).alias("records_below"),
        (col("later") - rank_in_word).alias("records_from"),
    )


def assign_batch_steps(
    records: DataFrame,
    max_bytes: int,
    max_records: int,
    total: tuple[int, int] | None = None,
) -> DataFrame:
    """Split the records into bounded batches by adding ``step``, which increases with each partition's offsets.

    No multi-record batch exceeds either limit. Filling each batch completely would require a sequential
    pass, so batches start at multiples of half of ``max_bytes``, and a record larger than that half gets its own.

    By default Spark creates a limited number of tasks and sizes them by compressed bytes, but records are sorted
    uncompressed. Block width and task count are therefore derived from ``total`` (value bytes, record count),
    which is computed if not provided. It does not affect the assigned steps.
    """
    half_max_bytes = max_bytes // 2
    size = value_bytes()
    n_bytes, n_records = (
        total or records.agg(coalesce(F.sum(size), lit(0)), count("*")).first()
    )
    estimated_bytes = max(n_bytes + RECORD_OVERHEAD * n_records, 1)
    block_width = min(
        BYTES_PER_BLOCK * n_records // estimated_bytes + 1, OFFSETS_PER_BLOCK
    )
    is_large = (size > half_max_bytes).cast("int")
    with_totals = with_running_aggregates(
        records,
        [],
        ["record_offset"],
        struct(*PARTITION_KEY, floor_div(col("record_offset"), block_width)),
        tasks=max(
            estimated_bytes // BYTES_PER_TASK + 1,
            records.sparkSession.sparkContext.defaultParallelism,
        ),
        bytes_so_far=RunningAggregate(F.sum, size),
        large_so_far=RunningAggregate(F.sum, is_large),
        records_so_far=RunningAggregate(F.sum, lit(1)),
    )
    size_step = (
        floor_div(col("bytes_so_far") - size, max(half_max_bytes, 1))
        + 2 * col("large_so_far")
        - is_large
    )
    count_step = floor_div(col("records_so_far") - 1, max_records)
    return with_totals.select(*records.columns, (size_step + count_step).alias("step"))


def value_bytes() -> Column:
    """Return the size of a record's value in UTF-8 bytes, or 0 if it is null."""
    return coalesce(octet_length("record_value"), lit(0))
