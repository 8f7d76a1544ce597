"""Benchmark decontamination using SimHash over item-sized sliding windows.

Every document window with the length of some benchmark item is fingerprinted. Windows within a
Hamming radius of an item's fingerprint are candidates, and are verified by an exact weighted shingle
similarity. The items are broadcast in blocks of bounded size, and the corpus is never shuffled.

Lengths are rounded down to four significant bits, losing less than a ninth, so that a few dozen window
lengths cover any benchmark. An item is indexed by its first and last window of the rounded length, and
verified at its full length. An item shorter than a shingle is looked up by the hash of all its words instead.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    window_hashes,
)
from footfall.llm.batches import Columns, map_texts, sanitize_text
from footfall.llm.corpus import doc_key
from footfall.llm.shingles import build_shingle_sets
from footfall.llm.simhash import HammingIndex, window_fingerprints
from footfall.llm.texts import Words, normalize_texts, to_utf8
from footfall.storage import materialize

# Per-item index overhead, in equivalent bytes of text.
ITEM_OVERHEAD = 256

# Shorter words are common to all texts. Including them would give unrelated windows similar fingerprints.
MIN_FINGERPRINT_WORD_BYTES = 4

# Characters of scripts written without spaces between words. Their UTF-8 lead byte is at least _WIDE_LEAD.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}ー]"
_WIDE_LEAD = 0xE0

_WINDOWS_AT_ONCE, _SHINGLES_AT_ONCE = 2**15, 2**20
_MATCH_SCHEMA = "doc_id bigint, doc_key struct<id: bigint, tag: bigint>, item_id bigint, start int, end int, similarity double"


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = 11,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 2**21,
) -> DataFrame:
    """Return one row per input row and matching item: ``doc_id``, ``doc_key``, ``item_id`` and the best window.

    The window spans word offsets ``start`` to ``end``. Its ``similarity``, at least ``threshold``, is the
    weighted fraction of the item's shingles that it contains; shingles are weighted by inverse item frequency.
    Case, punctuation and spacing are ignored. An unchanged item is always found, and an edited one if
    its fingerprint stays within ``radius`` bits. The corpus is scanned once per ``block_bytes`` of items.

    An item shorter than a shingle matches wherever all its words appear consecutively, however common they are.
    In scripts without spaces each character is a word. Texts and items without words match nothing.
    Null ids pass through, duplicate rows and items match independently, and other columns are ignored.
    """
    texts = docs.select(
        "doc_id", doc_key().alias("doc_key"), sanitize_text().alias("text")
    )
    items = materialize(
        _weight_item_shingles(benchmark, shingle_words), "benchmark-items"
    )
    total_bytes = items.agg(F.sum(octet_length("text") + ITEM_OVERHEAD)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)

    def match_block(block: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        return map_texts(
            texts,
            _ItemIndex(block_items.toArrow(), radius, shingle_words, threshold).matches,
            _MATCH_SCHEMA,
        )

    return reduce(
        DataFrame.union,
        (
            materialize(match_block(block), "benchmark-matches")
            for block in range(n_blocks)
        ),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and the max ``similarity`` (or 0) per input row."""
    per_doc = benchmark_matches(docs, benchmark, **match_options).groupBy("doc_key")
    matches = per_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("best"),
    )
    return (
        docs.select("doc_id", doc_key().alias("doc_key"))
        .join(matches, "doc_key", "left")
        .select(
            "doc_id",
            col("best").isNotNull().alias("contaminated"),
            coalesce("item_ids", array().cast("array<bigint>")).alias("item_ids"),
            coalesce("best", lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``benchmark_matches`` finds an item, preserving all columns."""
    contaminated_keys = benchmark_matches(docs, benchmark, **match_options).select(
        "doc_key"
    )
    keyed_docs = docs.select(doc_key().alias("doc_key"), struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "doc_key", "left_anti").select("row.*")


def window_length(n_words: int) -> int:
    """Return an item's window length: ``n_words`` rounded down to four significant bits."""
    shift = max(n_words.bit_length() - 4, 0)
    return n_words >> shift << shift


def _weight_item_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``item_id``, normalized ``text`` and ``shingles``, each weighted 1 / (distinct texts containing it)."""

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        texts = _normalize_and_segment(batch["text"])
        non_empty = np.flatnonzero(Words.of(texts).counts)
        sets = build_shingle_sets(texts, shingle_words).take(non_empty)
        shingles = pa.ListArray.from_arrays(sets.bounds, sets.items.view(np.int64))
        return {
            "item_id": batch["item_id"].take(non_empty),
            "text": texts.take(non_empty),
            "shingles": shingles,
        }

    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    items = map_texts(
        items, extract_shingles, "item_id bigint, text string, shingles array<bigint>"
    )
    items = items.withColumn("wording", xxhash64("text"))
    text_shingles = items.select(
        "wording", explode("shingles").alias("shingle")
    ).distinct()
    weighted = text_shingles.join(
        text_shingles.groupBy("shingle").agg((1 / count("*")).alias("weight")),
        "shingle",
    )
    shingles = weighted.groupBy("wording").agg(
        collect_list(struct("shingle", "weight")).alias("shingles")
    )
    return items.drop("shingles").join(shingles, "wording").drop("wording")


class _ItemIndex:
    """Index over one block of items: a Hamming index per window length, and sorted hashes for short items."""

    def __init__(
        self, items: pa.Table, radius: int, shingle_words: int, threshold: float
    ):
        words = Words.of(items["text"].combine_chunks())
        shingles = items["shingles"].combine_chunks()
        self.item_ids = items["item_id"].combine_chunks()
        self.lengths = words.counts
        self.shingle_words = shingle_words
        self.threshold = threshold
        shingle_items = offsets_to_segment_ids(shingles.offsets.to_numpy())
        hashes, weights = (column.to_numpy() for column in shingles.flatten().flatten())
        self.shingles, order = np.unique(
            _item_shingle_keys(hashes.view(np.uint64), shingle_items), return_index=True
        )
        self.weights = weights[order]
        self.totals = np.bincount(shingle_items[order], self.weights)

        entries = {}
        hashes = words.hashes()
        word_mask = _fingerprint_word_mask(words)
        self.short = {}
        for length in np.unique(self.lengths[self.lengths < shingle_words]).tolist():
            item_indices = np.flatnonzero(self.lengths == length)
            keys = window_hashes(hashes, length)[words.bounds[item_indices]]
            self.short[length] = np.sort(keys), item_indices[np.argsort(keys)]
        for item, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            if end - start < shingle_words:
                continue
            length = window_length(end - start)
            fingerprints = window_fingerprints(
                hashes[start:end], word_mask[start:end], [length]
            )[length].view(np.int64)
            entries.setdefault(length, []).extend(
                (fingerprints[pos], item, pos) for pos in {0, len(fingerprints) - 1}
            )
        self.by_length = {}
        for length, rows in entries.items():
            fingerprints, item_indices, offsets = np.array(rows, np.int64).T.copy()
            self.by_length[length] = (
                HammingIndex(fingerprints.view(np.uint64), radius),
                item_indices,
                offsets,
            )

    def matches(self, batch: pa.RecordBatch) -> Columns:
        words = Words.of(_normalize_and_segment(batch["text"]))
        hashes = words.hashes()
        shingles = window_hashes(hashes, self.shingle_words)
        matches = [np.empty((5, 0))]
        for rows, items, starts in self._candidates(hashes, words):
            start = np.maximum(starts, words.bounds[rows])
            end = np.minimum(starts + self.lengths[items], words.bounds[rows + 1])
            similarity = self._similarity(shingles, items, start, end)
            scored = np.stack(
                [
                    rows,
                    items,
                    start - words.bounds[rows],
                    end - words.bounds[rows],
                    similarity,
                ]
            )
            matches.append(scored[:, similarity >= self.threshold])

        matches = np.concatenate(
            [*matches, *self._short_matches(hashes, words)], axis=1
        )
        (rows, items, starts, ends), similarity = (
            matches[:4].astype(np.int64),
            matches[4],
        )
        order = np.lexsort([starts, -similarity, items, rows])
        best = order[find_run_offsets(rows[order], items[order])[:-1]]
        window_columns = {
            "start": starts[best],
            "end": ends[best],
            "similarity": similarity[best],
        }
        doc_columns = {
            name: batch[name].take(rows[best]) for name in ("doc_id", "doc_key")
        }
        return (
            doc_columns | {"item_id": self.item_ids.take(items[best])} | window_columns
        )

    def _short_matches(self, hashes: np.ndarray, words: Words) -> Iterator[np.ndarray]:
        """Yield (row, item, start, end, similarity 1) for the first occurrence of each short item in each text."""
        for length, (keys, items) in self.short.items():
            starts, rows = words.windows(length)
            window_keys = window_hashes(hashes, length)[starts]
            positions = np.searchsorted(keys[:-1], window_keys)
            hits = np.flatnonzero(keys[positions] == window_keys)
            hits = hits[
                np.unique(rows[hits] << 32 | positions[hits], return_index=True)[1]
            ]
            counts = np.searchsorted(keys, window_keys[hits], "right") - positions[hits]
            matched_items = items[concat_ranges(positions[hits], counts)]
            hits = np.repeat(hits, counts)
            start = starts[hits] - words.bounds[rows[hits]]
            yield np.stack(
                [rows[hits], matched_items, start, start + length, np.ones(len(hits))]
            )

    def _candidates(self, hashes: np.ndarray, words: Words) -> Iterator[np.ndarray]:
        """Yield bounded batches of (row, item, implied item start) for windows within the Hamming radius.

        Windows that cross a text boundary are skipped.
        """
        max_length = max(self.by_length, default=1)
        word_mask = _fingerprint_word_mask(words)
        for chunk_start in range(0, len(hashes), _WINDOWS_AT_ONCE):
            chunk = slice(chunk_start, chunk_start + _WINDOWS_AT_ONCE + max_length - 1)
            fingerprints = window_fingerprints(
                hashes[chunk], word_mask[chunk], self.by_length
            )
            hits = [np.empty((3, 0), np.int64)]
            for length, (index, items, offsets) in self.by_length.items():
                windows, entries = index.search(fingerprints[length])
                rows = np.searchsorted(words.bounds, chunk_start + windows, "right") - 1
                in_bounds = chunk_start + windows + length <= words.bounds[rows + 1]
                hits.append(
                    np.stack(
                        [rows, items[entries], chunk_start + windows - offsets[entries]]
                    )[:, in_bounds]
                )
            candidates = np.unique(np.concatenate(hits, axis=1), axis=1)
            yield from np.array_split(
                candidates,
                candidates.shape[1] * max_length // _SHINGLES_AT_ONCE + 1,
                axis=1,
            )

    def _similarity(
        self,
        shingles: np.ndarray,
        items: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        """Return the weighted fraction of each item's shingles found between word offsets ``start`` and ``end``."""
        counts = np.maximum(end - start - self.shingle_words + 1, 0)
        windows = offsets_to_segment_ids(lengths_to_offsets(counts))
        keys = _item_shingle_keys(
            shingles[concat_ranges(start, counts)], items[windows]
        )
        positions = np.searchsorted(self.shingles[:-1], keys)
        hits = np.unique((windows << 32 | positions)[self.shingles[positions] == keys])
        return (
            np.bincount(hits >> 32, self.weights[hits & 0xFFFFFFFF], len(items))
            / self.totals[items]
        )


def _normalize_and_segment(texts: pa.Array) -> pa.Array:
    """Normalize the texts and segment scripts without spaces into one word per character."""
    texts = normalize_texts(texts)
    return (
        pc.replace_substring_regex(texts, _UNSPACED, r" \0 ")
        if (to_utf8(texts)[0] >= _WIDE_LEAD).any()
        else texts
    )


def _fingerprint_word_mask(words: Words) -> np.ndarray:
    """Return a mask of the words to fingerprint. Wide characters are included to cover scripts without spaces."""
    return (words.ends - words.starts >= MIN_FINGERPRINT_WORD_BYTES) | (
        words.data[words.starts] >= _WIDE_LEAD
    )


def _item_shingle_keys(shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
    return shingles + items.astype(np.uint64) * GOLDEN_GAMMA
