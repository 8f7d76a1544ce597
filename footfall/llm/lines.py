"""Line deduplication by overlapping windows of consecutive lines, in built-in functions only.

A single repeated line is often legitimate, such as a heading; several in a row are boilerplate or a
copy (Raffel et al., "Exploring the limits of transfer learning", 2020). Only hashes and positions are
shuffled to find them. A window that most documents share is reduced to one row per task before the
shuffle, and adaptive execution splits the join that finds its occurrences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    btrim,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.corpus import WHITESPACE, doc_key
from footfall.llm.spans import (
    merge_spans,
    spans_or_empty,
    total_span_length,
    remove_spans,
)
from footfall.operators.joins import join_lookup
from footfall.storage import materialize


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every run of ``window`` lines that occurs earlier, in a smaller ``doc_id`` or in the same text.

    Returns a row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and
    ``removed``, the spans of line numbers from 0. Lines are compared without the white space around
    them. Blank lines are no part of a window, and go only if they lie inside a removed one. Windows
    are judged on the input, not on what is left.

    A null or empty text has no lines and stays as it is. Repeated rows are one document and get the
    same result; a null id comes after all others. Other columns are ignored.
    """
    keyed = docs.select("doc_id", "text", doc_key().alias("doc_key"))
    windows = materialize(_hash_line_windows(keyed, window), "line-windows")
    place = struct("doc_key", "start")
    counted = windows.groupBy("high", "low").agg(
        F.min(place).alias("first"), F.count("*").alias("occurrences")
    )
    repeated = counted.filter(col("occurrences") > 1).drop("occurrences")
    later = join_lookup(windows, repeated, ["high", "low"], "inner").filter(
        place != col("first")
    )
    covered = later.groupBy("doc_key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("windows")
    )
    merged = covered.select("doc_key", merge_spans(col("windows")).alias("removed"))

    rewritten = array_join(remove_spans(_lines(), col("removed")), "\n")
    return keyed.join(merged, "doc_key", "left").select(
        "doc_id",
        when(col("removed").isNull(), col("text")).otherwise(rewritten).alias("text"),
        when(col("text") != "", size(_lines()))
        .otherwise(0)
        .cast("bigint")
        .alias("n_lines"),
        total_span_length(spans_or_empty("removed")).alias("n_removed"),
        spans_or_empty("removed").alias("removed"),
    )


def _lines() -> Column:
    return split("text", "\n")


def _hash_line_windows(keyed: DataFrame, window: int) -> DataFrame:
    """Each window's ``doc_key``, its line numbers ``start`` and ``end``, and a 128-bit hash ``high``, ``low``."""

    def numbered(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"), btrim(line, lit(WHITESPACE)).alias("content")
        )

    filled = F.filter(transform(_lines(), numbered), lambda line: line["content"] != "")
    count = greatest(size("filled") - window + 1, lit(0))
    shifted = [
        F.slice("filled", shift + 1, count).alias(f"line_{shift}")
        for shift in range(window)
    ]
    contents = [col(f"line_{shift}.content") for shift in range(window)]
    return (
        keyed.select("doc_key", filled.alias("filled"))
        .select("doc_key", inline(arrays_zip(*shifted)))
        .select(
            "doc_key",
            col("line_0.number").alias("start"),
            (col(f"line_{window - 1}.number") + 1).alias("end"),
            xxhash64(lit(0), *contents).alias("high"),
            xxhash64(lit(1), *contents).alias("low"),
        )
    )
