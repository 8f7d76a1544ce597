"""Helpers for running NumPy code on size-bounded chunks of Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from footfall.storage import SHUFFLE_CLEANUP_SETTING, setting

# Intermediate arrays are many times larger than the input text; small chunks keep them in the CPU cache.
CHUNK_BYTES, CHUNK_ROWS = 2**18, 2**12
STRIPE_SIZE = 2**13

Columns = dict[str, pa.Array | np.ndarray | list]


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of at most ``CHUNK_ROWS`` texts and roughly ``CHUNK_BYTES``, never splitting a text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + CHUNK_BYTES // CHUNK_ROWS
    )
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    offsets = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe to decode by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_to_texts(
    func: Callable[..., pa.Array | np.ndarray | list],
    return_type: str,
    text: Column | str,
    *extra_columns,
) -> Column:
    """Apply ``func`` as an Arrow UDF of ``return_type`` to chunks of ``sanitize_text(text)`` and ``extra_columns``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            _to_arrow_array(
                func(*(column[chunk_slice] for column in columns)), arrow_type
            )
            for chunk_slice in iter_chunk_slices(columns[0])
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return arrow_udf(apply_in_chunks, spark_type)(sanitize_text(text), *extra_columns)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: StructType | str
) -> DataFrame:
    """Map ``func`` over chunks of ``df``, which must have a ``text`` column."""
    return _map_arrow_chunks(df, func, schema, _iter_text_chunks)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    """Map ``func`` over batches of complete groups, sorted by the integer column ``key``.

    Batches are roughly ``batch_bytes`` regardless of partition size, so each group must be bounded in size.
    Unlike ``applyInArrow``, this processes many small groups in a single call.
    """

    def iter_group_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for chunk in _iter_text_chunks(batches):
            if buffer_bytes >= batch_bytes:
                group_end = np.searchsorted(
                    chunk[key].to_numpy(), buffer[-1][key][-1].as_py(), "right"
                )
                if group_end < len(chunk):
                    yield pa.concat_batches([*buffer, chunk[:group_end]])
                    buffer = []
                    buffer_bytes = 0
                    chunk = chunk[group_end:]
            buffer.append(chunk)
            buffer_bytes += chunk.nbytes
        if buffer:
            yield pa.concat_batches(buffer)

    return _map_arrow_chunks(
        df.repartition(key).sortWithinPartitions(key), func, schema, iter_group_batches
    )


def sum_over_partitions(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Accumulate every batch of ``df`` into a zero-initialised array of the given ``shape`` using ``add_batch``.

    Each partition computes a partial sum. These are split into fixed-size stripes and merged on the executors,
    so the driver collects a single array regardless of the number of partitions.
    """

    def add_stripe(total: np.ndarray, stripe: Row | dict) -> None:
        total.reshape(-1)[
            stripe["start"] : stripe["start"] + STRIPE_SIZE
        ] += np.frombuffer(stripe["values"], dtype)

    def accumulate(add_item: Callable, items: Iterable) -> np.ndarray:
        total = np.zeros(shape, dtype)
        for item in items:
            add_item(total, item)
        return total

    def iter_nonzero_stripes(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, total.size, STRIPE_SIZE):
            if (stripe := total.reshape(-1)[start : start + STRIPE_SIZE]).any():
                yield pa.record_batch({"start": [start], "values": [stripe.tobytes()]})

    def merge_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_nonzero_stripes(
            accumulate(
                add_stripe,
                (stripe for batch in batches for stripe in batch.to_pylist()),
            )
        )

    schema = "start bigint, values binary"
    partial_sums = df.mapInArrow(
        lambda batches: iter_nonzero_stripes(accumulate(add_batch, batches)), schema
    )
    with setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        return accumulate(
            add_stripe,
            partial_sums.repartition("start")
            .mapInArrow(merge_stripes, schema)
            .collect(),
        )


def _iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    )


def _map_arrow_chunks(
    df: DataFrame, func: Callable, schema: StructType | str, iter_chunks: Callable
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            columns = func(chunk)
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, spark_schema)


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
