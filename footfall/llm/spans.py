"""Column expressions for arrays of half-open ``[start, end)`` spans.

No lambda here references an outer column, so each expression runs in linear time even if Spark inlines its argument.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    flatten,
    lit,
    size,
    when,
    zip_with,
)

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def spans_or_empty(spans: Column | str) -> Column:
    return coalesce(spans, array().cast(SPANS_SCHEMA))


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Spans must be sorted by start and have non-decreasing ends."""
    starts, ends = spans["start"], spans["end"]
    prev_ends = array_prepend(ends, -1)
    next_starts = F.slice(starts, 2, size(spans))
    merged_starts = zip_with(
        starts, prev_ends, lambda start, prev_end: when(start > prev_end, start)
    )
    merged_ends = zip_with(
        ends,
        next_starts,
        lambda end, next_start: when(next_start.isNull() | (next_start > end), end),
    )
    return arrays_zip(array_compact(merged_starts), array_compact(merged_ends)).cast(
        SPANS_SCHEMA
    )


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Return the non-null ``items`` outside ``spans``, which must be sorted and disjoint."""

    def build_span_mask(span: Column, prev_end: Column) -> Column:
        gap_length = span["start"] - prev_end
        span_length = span["end"] - span["start"]
        return concat(
            array_repeat(lit(True), gap_length), array_repeat(lit(False), span_length)
        )

    keep_mask = flatten(
        array_compact(zip_with(spans, array_prepend(spans["end"], 0), build_span_mask))
    )
    return array_compact(
        zip_with(items, keep_mask, lambda item, keep: when(keep.isNull() | keep, item))
    )
