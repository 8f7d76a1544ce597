"""Word shingle sets for a batch of texts: construction, prefix extraction and pairwise intersection."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    lengths_to_offsets,
    occurrences,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
    window_hashes,
)
from footfall.llm.texts import Words

COUNTER_BITS = 21

# A prefix token is the rank of a shingle's frequency counter followed by additional bits of its hash.
TOKEN_BITS = 47

# Tokens added to the minimum prefix length, so the prefixes of similar sets share this many more tokens.
SPARE_TOKENS = 3

_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class Sets:
    """Sets stored as a flat array with offsets. Set i is ``items[bounds[i]:bounds[i + 1]]``."""

    items: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> "Sets":
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        return Sets(self.items[concat_ranges(starts, sizes)], lengths_to_offsets(sizes))

    def counters(self) -> np.ndarray:
        """Return each shingle's frequency counter index, taken from the high bits of its hash."""
        return (self.items >> (64 - COUNTER_BITS)).view(np.int64)

    def digests(self) -> list[bytes]:
        """Return an order-independent 128-bit digest of each set."""
        halves = np.zeros((2, len(self.sizes)), np.uint64)
        for half, hashes in zip(halves, (self.items, mix64(self.items)), strict=True):
            np.add.at(half, offsets_to_segment_ids(self.bounds), hashes)
        return [digest.tobytes() for digest in halves.T]


def build_shingle_sets(texts: pa.Array, width: int) -> Sets:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles. Shorter texts are padded to one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    n_shingles = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    offsets = lengths_to_offsets(n_shingles + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingles = window_hashes(padded, width)[concat_ranges(offsets[:-1], n_shingles)]
    text_ids = offsets_to_segment_ids(lengths_to_offsets(n_shingles))
    _, distinct = occurrences(shingles, text_ids)
    return Sets(
        shingles[distinct],
        lengths_to_offsets(np.bincount(text_ids[distinct], minlength=len(texts))),
    )


def extract_prefixes(sets: Sets, threshold: Fraction, ranks: np.ndarray) -> Sets:
    """Return each set's tokens for prefix filtering, ordered by counter ``ranks``. Supports up to 65,536 sets."""
    hash_bits = TOKEN_BITS - COUNTER_BITS
    sizes = sets.sizes
    tokens = ranks[sets.counters()].astype(np.int64) << hash_bits | sets.items.view(
        np.int64
    ) & (2**hash_bits - 1)
    sorted_tokens = np.sort(
        offsets_to_segment_ids(sets.bounds) << TOKEN_BITS | tokens
    ) & (2**TOKEN_BITS - 1)
    max_unmatched = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.minimum(max_unmatched + 1 + SPARE_TOKENS, sizes)
    return Sets(
        sorted_tokens[concat_ranges(sets.bounds[:-1], prefix_lengths)],
        lengths_to_offsets(prefix_lengths),
    )


def intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Compute the intersection size of every (left, right) pair of sets by multiplying incidence matrices."""
    items, item_ids = np.unique(
        np.concatenate([left.items, right.items]), return_inverse=True
    )
    ids_by_side = np.split(item_ids, [len(left.items)])
    is_shared = np.logical_and(
        *(np.bincount(side_ids, minlength=len(items)) for side_ids in ids_by_side)
    )
    shape = len(left.sizes), len(right.sizes)
    rows = np.concatenate(
        [
            offsets_to_segment_ids(left.bounds),
            shape[0] + offsets_to_segment_ids(right.bounds),
        ]
    )[is_shared[item_ids]]
    columns = (np.cumsum(is_shared) - 1)[item_ids][is_shared[item_ids]]

    sizes = np.zeros(shape, np.int64)
    chunk_size = max(min(_MATRIX_CELLS // max(sum(shape), 1), is_shared.sum()), 1)
    for start in range(0, is_shared.sum(), chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((sum(shape), chunk_size), np.float32)
        np.add.at(
            incidence.reshape(-1),
            rows[in_chunk] * chunk_size + columns[in_chunk] - start,
            np.float32(1),
        )
        sizes += (incidence[: shape[0]] @ incidence[shape[0] :].T).astype(np.int64)
    return sizes
