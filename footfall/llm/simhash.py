"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

from collections.abc import Collection, Iterator

import numpy as np

from footfall.llm.arrays import lengths_to_offsets, concat_ranges

BLOCKS, BLOCK_BITS = 4, 16
_PAIRS_AT_ONCE, _WORDS_IN_CACHE = 2**20, 2000


def window_fingerprints(
    hashes: np.ndarray, feature_mask: np.ndarray, lengths: Collection[int]
) -> dict[int, np.ndarray]:
    """Return every window's SimHash, keyed by window length: the bitwise majority of the hashes in ``feature_mask``.

    Selected words score 0 or 2 per bit, and other words a neutral 1. Scores are stored as prefix sums, so
    each window costs one subtraction regardless of its length. Several counters are packed into each 64-bit
    integer, and their carries cancel in that subtraction.
    """
    max_length = max(lengths, default=1)
    counter_dtype = np.min_scalar_type(2 * max_length)
    chunk_size = max(_WORDS_IN_CACHE, max_length)
    fingerprints = {
        length: np.empty(max(len(hashes) - length + 1, 0), np.uint64)
        for length in lengths
    }
    for start in range(0, len(hashes), chunk_size):
        chunk = slice(start, start + chunk_size + max_length - 1)
        bit_scores = np.ones((len(hashes[chunk]) + 1, 64), counter_dtype)
        bit_scores[1:][feature_mask[chunk]] = 2 * np.unpackbits(
            hashes[chunk][feature_mask[chunk]].view(np.uint8)
        ).reshape(-1, 64)
        prefix_sums = np.cumsum(bit_scores.view(np.uint64), axis=0)
        for length in lengths:
            window_sums = (
                prefix_sums[length:][:chunk_size] - prefix_sums[:-length][:chunk_size]
            ).view(counter_dtype)
            fingerprints[length][start : start + chunk_size] = np.packbits(
                window_sums > length
            ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Exact search within a Hamming ``radius`` using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Matching fingerprints differ by at most ``radius // BLOCKS`` bits in at least one block. Each block has
    a lookup table that indexes a fingerprint under every value within that distance of its own. The
    tables are built lazily on the first search to keep the index small when it is serialized for a task.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. May contain duplicates."""
        self.tables = self.tables or list(
            map(self._table, _split_fingerprints(self.fingerprints))
        )
        matches = [np.empty((2, 0), np.int64)]
        for block, (occupied, offsets, postings) in zip(
            _split_fingerprints(queries), self.tables, strict=True
        ):
            hits = np.flatnonzero(occupied.take(block))
            keys = block.take(hits)
            starts = offsets.take(keys)
            counts = offsets[1:].take(keys) - starts
            n_batches = counts.sum() // _PAIRS_AT_ONCE + 1
            for batch in (slice(start, None, n_batches) for start in range(n_batches)):
                query_ids = np.repeat(hits[batch], counts[batch])
                candidate_ids = postings.take(
                    concat_ranges(starts[batch], counts[batch])
                )
                distances = np.bitwise_count(
                    queries.take(query_ids) ^ self.fingerprints.take(candidate_ids)
                )
                if len(within_radius := np.flatnonzero(distances <= self.radius)):
                    matches.append(
                        np.stack(
                            [query_ids[within_radius], candidate_ids[within_radius]]
                        )
                    )
        return tuple(np.concatenate(matches, axis=1))

    def _table(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build a block's inverted index: a mask of non-empty buckets, the bucket offsets and the postings."""
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(2**BLOCK_BITS)) <= self.radius // BLOCKS
        )
        keys = (block[:, None] ^ flip_masks).astype(np.uint16).ravel()
        postings = np.argsort(keys, kind="stable") // len(flip_masks)
        offsets = lengths_to_offsets(np.bincount(keys, minlength=2**BLOCK_BITS))
        return (
            offsets[1:] > offsets[:-1],
            offsets.astype(np.int32),
            postings.astype(np.int32),
        )


def _split_fingerprints(fingerprints: np.ndarray) -> Iterator[np.ndarray]:
    return (
        block.astype(np.intp)
        for block in fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
    )
