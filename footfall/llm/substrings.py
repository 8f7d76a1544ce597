"""Substring deduplication with an FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content. A
window's *anchor* is its minimizer: the minimum hash of its word n-grams, which identical windows share.
A *segment* is a run of consecutive windows in a document with the same anchor. Segments are sharded by
anchor, and each shard indexes its segments and queries the index with them. A full-window match
identifies the first document containing that window.

Anchors and hashes are only used for routing; the index compares the actual words. Text is shuffled only
for anchors shared by multiple documents, and only once per distinct segment. A skewed anchor, with too
many distinct segments for one shard, is repartitioned by making each of its windows its own anchor.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from footfall.llm.arrays import (
    lengths_to_offsets,
    chain_hash,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    sliding_reduce,
    window_hashes,
)
from footfall.llm.batches import (
    Columns,
    apply_to_texts,
    map_groups,
    map_texts,
    sanitize_text,
)
from footfall.llm.corpus import doc_key
from footfall.llm.fm_index import FMIndex
from footfall.llm.spans import merge_spans, spans_or_empty, total_span_length
from footfall.llm.texts import Words, from_utf8
from footfall.operators.joins import join_lookup, prevent_broadcast
from footfall.storage import materialize

SHARD_BYTES = 2**22

_TEXT_KEY = ["id", "tag"]
_PIECE_KEY = ["anchor", "digest"]
_SEGMENT_SCHEMA = "anchor bigint, digest bigint, first_doc bigint, last_doc bigint"


def remove_repeated_substrings(
    docs: DataFrame, window: int = 50, crowd: int = 256
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``,
    ``n_removed``, the ``removed`` spans of zero-based word indices, and ``copied_from``, the documents where
    the removed windows first occur. Matching uses the original text, before any removal. ``crowd`` is the
    number of distinct segments above which an anchor is treated as skewed; it does not affect the result.

    Null text is treated as empty. Duplicate rows count as one document and get the same result; null ids
    sort last. Other columns are ignored, and empty input produces empty output.
    """
    keyed = docs.select(
        "doc_id", sanitize_text().alias("text"), doc_key().alias("key")
    ).select("doc_id", "text", "key.*")
    texts = keyed.select(
        *_TEXT_KEY, col("id").alias("first_doc"), col("id").alias("last_doc"), "text"
    )
    duplicates = _find_repeated_windows(
        texts, window, (max(2 * window // 5, 1), window), crowd
    )
    span = struct("start", (col("start") + col("n_windows") + window - 1).alias("end"))
    spans_by_doc = duplicates.groupBy(*_TEXT_KEY).agg(
        sort_array(collect_set(span)).alias("spans"),
        sort_array(collect_set("owner")).alias("copied_from"),
    )
    merged = spans_by_doc.select(
        *_TEXT_KEY, merge_spans(col("spans")).alias("removed"), "copied_from"
    )
    joined = keyed.join(
        prevent_broadcast(materialize(merged, "substring-spans")), _TEXT_KEY, "left"
    )
    removed = spans_or_empty("removed")
    return joined.withColumn(
        "left",
        apply_to_texts(
            _remove_word_spans, "text string, n_words bigint", "text", removed
        ),
    ).select(
        "doc_id",
        "left.*",
        total_span_length(removed).alias("n_removed"),
        removed.alias("removed"),
        coalesce("copied_from", array().cast("array<bigint>")).alias("copied_from"),
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, anchor_widths: Sequence[int], crowd: int
) -> DataFrame:
    """Find runs of ``n_windows`` windows at ``start`` that first occur in ``owner``, a document before ``last_doc``.

    ``texts`` has the key columns, ``text``, and the ``first_doc`` and ``last_doc`` containing that text.
    """
    split_segments = partial(
        _split_into_segments, window=window, anchor_width=anchor_widths[0]
    )
    segments = map_texts(
        texts,
        split_segments,
        f"id bigint, tag bigint, {_SEGMENT_SCHEMA}, start int, n_windows int",
    )
    segments = materialize(segments, "substring-pieces")
    shared_anchors = (
        segments.groupBy("anchor")
        .agg(*_doc_range_aggregates())
        .filter("first_doc < last_doc")
        .select("anchor")
    )
    candidates = materialize(
        join_lookup(segments, shared_anchors, ["anchor"], "left_semi"),
        "substring-shared",
    )
    distinct_segments = materialize(
        _deduplicate_segments(texts, candidates, window, crowd), "substring-texts"
    )

    search = partial(_search_shard, window=window)
    schema = "anchor bigint, digest bigint, skipped int, n_windows int, owner bigint"
    is_skewed = col("crowded") if anchor_widths[1:] else lit(False)
    matches = map_groups(
        distinct_segments.filter(~is_skewed), "anchor", search, schema, SHARD_BYTES
    )
    if not distinct_segments.filter(is_skewed).isEmpty():
        skewed_texts = (
            distinct_segments.filter(is_skewed)
            .drop("crowded")
            .withColumnsRenamed(dict(zip(_PIECE_KEY, _TEXT_KEY)))
        )
        skewed_matches = _merge_adjacent_windows(
            _find_repeated_windows(skewed_texts, window, anchor_widths[1:], crowd)
        )
        matches = matches.union(materialize(skewed_matches, "substring-runs"))
    duplicates = (
        candidates.drop("n_windows")
        .join(prevent_broadcast(matches), _PIECE_KEY)
        .filter("owner < last_doc")
    )
    return duplicates.select(
        *_TEXT_KEY, (col("start") + col("skipped")).alias("start"), "n_windows", "owner"
    )


def _merge_adjacent_windows(duplicates: DataFrame) -> DataFrame:
    """Merge adjacent windows with the same ``owner``, so joining back to documents fans out per run, not per window."""
    span = struct("start", (col("start") + col("n_windows")).alias("end"))
    spans_by_owner = duplicates.groupBy(*_TEXT_KEY, "owner").agg(
        sort_array(collect_set(span)).alias("spans")
    )
    runs = spans_by_owner.select(*_TEXT_KEY, "owner", inline(merge_spans(col("spans"))))
    return runs.select(
        *_TEXT_KEY, "start", (col("end") - col("start")).alias("n_windows"), "owner"
    )


def _doc_range_aggregates() -> tuple[Column, Column]:
    return F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc")


def _deduplicate_segments(
    texts: DataFrame, segments: DataFrame, window: int, crowd: int
) -> DataFrame:
    """Return each distinct segment with its document id range, its ``text`` and a ``crowded`` flag for skewed anchors."""
    first_occurrence = F.min(struct(*_TEXT_KEY, "start", "n_windows")).alias("place")
    distinct_segments = segments.groupBy(*_PIECE_KEY).agg(
        *_doc_range_aggregates(), first_occurrence
    )
    skewed_anchors = (
        distinct_segments.groupBy("anchor")
        .agg((count("place") > crowd).alias("crowded"))
        .filter("crowded")
    )
    is_skewed = col("crowded").isNotNull().alias("crowded")
    segment = struct(
        *_PIECE_KEY,
        "first_doc",
        "last_doc",
        is_skewed,
        "place.start",
        "place.n_windows",
    )
    by_text = join_lookup(distinct_segments, skewed_anchors, ["anchor"]).groupBy(
        "place.id", "place.tag"
    )
    segments_by_text = by_text.agg(collect_list(segment).alias("pieces"))
    source_texts = (
        texts.select(*_TEXT_KEY, "text")
        .dropDuplicates(_TEXT_KEY)
        .join(prevent_broadcast(segments_by_text), _TEXT_KEY)
    )
    return map_texts(
        source_texts,
        partial(_extract_segment_text, window=window),
        f"{_SEGMENT_SCHEMA}, crowded boolean, text string",
    )


def _split_into_segments(
    batch: pa.RecordBatch, window: int, anchor_width: int
) -> Columns:
    words = Words.of(batch["text"])
    starts, text_ids = words.windows(window)
    ngram_hashes = window_hashes(words.hashes(), anchor_width)
    anchors = sliding_reduce(ngram_hashes, window - anchor_width + 1, np.minimum)[
        starts
    ]
    window_digests = window_hashes(ngram_hashes, window - anchor_width + 1)[starts]

    # Cap segments at ``window`` windows, even in periodic text, so the first and last windows identify a segment.
    run_offsets = find_run_offsets(text_ids, anchors)
    first_windows = np.flatnonzero(concat_ranges(0, np.diff(run_offsets)) % window == 0)
    n_windows = np.diff(first_windows, append=len(starts))
    digests = chain_hash(
        chain_hash(
            window_digests[first_windows], window_digests[first_windows + n_windows - 1]
        ),
        n_windows.view(np.uint64),
    )
    return {
        name: batch[name].take(text_ids[first_windows])
        for name in (*_TEXT_KEY, "first_doc", "last_doc")
    } | {
        "anchor": anchors[first_windows].view(np.int64),
        "digest": digests.view(np.int64),
        "start": starts[first_windows] - words.bounds[text_ids[first_windows]],
        "n_windows": n_windows,
    }


def _extract_segment_text(batch: pa.RecordBatch, window: int) -> Columns:
    words = Words.of(batch["text"])
    segments = batch["pieces"].flatten()
    start_words = (
        np.repeat(words.bounds[:-1], batch["pieces"].value_lengths())
        + segments.field("start").to_numpy()
    )
    byte_starts = words.starts[start_words]
    byte_lengths = (
        words.ends[start_words + segments.field("n_windows").to_numpy() + window - 2]
        - byte_starts
    )
    columns = {field.name: segments.field(field.name) for field in segments.type}
    return columns | {
        "text": from_utf8(
            words.data[concat_ranges(byte_starts, byte_lengths)],
            lengths_to_offsets(byte_lengths),
        )
    }


def _search_shard(shard: pa.RecordBatch, window: int) -> Columns:
    """Index the shard's segments under their ``first_doc`` and return runs of consecutive full-window matches."""
    words = Words.of(shard["text"])
    index = FMIndex(words, shard["first_doc"].to_numpy(), depth=window)
    match_lengths, owners = index.matching_statistics(
        words, before=shard["last_doc"].to_numpy(), at_least=window
    )
    starts = np.flatnonzero(match_lengths >= window)
    segment_ids = np.searchsorted(words.bounds, starts, "right") - 1
    run_offsets = find_run_offsets(
        segment_ids, owners[starts], starts - np.arange(len(starts))
    )
    starts, segment_ids = starts[run_offsets[:-1]], segment_ids[run_offsets[:-1]]
    match_columns = {
        "skipped": starts - words.bounds[segment_ids],
        "n_windows": np.diff(run_offsets),
        "owner": owners[starts],
    }
    return {name: shard[name].take(segment_ids) for name in _PIECE_KEY} | match_columns


def _remove_word_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Drop the ``removed`` word spans and their trailing whitespace. Returns the texts and original word counts."""
    words, spans = Words.of(texts), removed.flatten()
    text_ids = offsets_to_segment_ids(
        lengths_to_offsets(removed.value_lengths().to_numpy())
    )
    start_words, end_words = (
        words.bounds[text_ids] + spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    text_ends = words.offsets[1:] - 1
    byte_starts = words.starts[start_words]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[end_words], text_ends[text_ids]
        )
        - byte_starts
    )

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_lengths)] = keep_mask[text_ends] = False
    remaining_lengths = (
        text_ends
        - words.offsets[:-1]
        - np.bincount(text_ids, byte_lengths, len(texts)).astype(np.int64)
    )
    remaining_texts = from_utf8(
        words.data[keep_mask], lengths_to_offsets(remaining_lengths)
    )
    return pa.StructArray.from_arrays(
        [remaining_texts, words.counts], ["text", "n_words"]
    )
