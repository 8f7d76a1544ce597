"""Succinct data structures backing an FM-index. All queries are vectorized over NumPy arrays."""

import numpy as np

from footfall.llm.arrays import lengths_to_offsets, find_run_offsets


class RankBitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_mask
        )


class WaveletTree:
    """A Shannon-coded wavelet tree. Frequent symbols have short paths, so its size is close to the sequence's entropy.

    Symbols must be numbered from 0 by descending frequency. Codes then increase with the symbol number, and
    the nodes of a level have consecutive prefixes. All nodes of a level share one bit vector.
    """

    def __init__(self, symbols: np.ndarray):
        self.lengths = np.maximum(
            np.ceil(np.log2(len(symbols) / np.bincount(symbols))), 1
        ).astype(np.int64)
        self.depth = int(self.lengths[-1])
        self.codes = lengths_to_offsets(1 << (self.depth - self.lengths))[:-1]
        self.levels = []
        codes = self.codes[symbols].astype(np.int32)
        for level in range(self.depth):
            min_code = int(self.codes[np.searchsorted(self.lengths, level, "right")])
            shift = self.depth - level
            codes = codes.compress(codes >= min_code)
            nodes = (codes >> shift) - (min_code >> shift)
            goes_right = (codes & 1 << (shift - 1)) != 0
            run_starts = find_run_offsets(nodes)[:-1]
            node_starts = np.empty(len(run_starts), np.int64)
            node_starts[nodes[run_starts]] = run_starts
            bits = RankBitVector(goes_right)
            self.levels.append(
                (bits, min_code >> shift, node_starts, bits.rank(node_starts))
            )
            codes = np.concatenate(
                [codes.compress(~goes_right), codes.compress(goes_right)]
            )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each of ``positions[:, i]``."""
        order = np.argsort(symbols)
        codes = self.codes[symbols[order]]
        lengths = self.lengths[symbols[order]]
        ranks = positions.take(order, axis=1)
        for level, (bits, first_node, node_starts, ones_before) in enumerate(
            self.levels
        ):
            n_finished = np.searchsorted(lengths, level, "right")
            shift = self.depth - level
            nodes = (codes[n_finished:] >> shift) - first_node
            active_ranks = ranks[:, n_finished:]
            ones = bits.rank(node_starts[nodes] + active_ranks) - ones_before[nodes]
            active_ranks[:] = np.where(
                codes[n_finished:] & 1 << (shift - 1), ones, active_ranks - ones
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return ranks.take(inverse_order, axis=1)


class MinSegmentTree:
    """A segment tree for range minimum queries over unsigned values. Node i has children 2i and 2i + 1."""

    def __init__(self, values: np.ndarray):
        self.leaves = 1 << len(values).bit_length()
        self.top = np.iinfo(values.dtype).max
        self.nodes = np.full(2 * self.leaves, self.top, values.dtype)
        self.values = self.nodes[self.leaves :]
        self.values[: len(values)] = values
        width = self.leaves
        while width := width // 2:
            children = self.nodes[2 * width : 4 * width]
            self.nodes[width : 2 * width] = np.minimum(children[0::2], children[1::2])

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each ``values[start:end]``, or the dtype's maximum for an empty range."""
        minima = np.full(len(starts), self.top, self.nodes.dtype)
        query_idx = np.arange(len(starts))
        low = starts + self.leaves
        high = ends + self.leaves
        while len(pending := np.flatnonzero(low < high)):
            query_idx = query_idx[pending]
            low = low[pending]
            high = high[pending]
            minima[query_idx] = np.minimum(
                minima[query_idx], np.minimum(self.nodes[low], self.nodes[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
        return minima

    def nearest_below(
        self, positions: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        """Find the nearest position with a value below each limit, in direction ``step`` (1 or -1). One must exist."""
        node = positions + self.leaves
        near_child = int(step < 0)
        query_idx = np.arange(len(node))
        while len(
            query_idx := query_idx[self.nodes[node[query_idx]] >= limits[query_idx]]
        ):
            adjacent = node[query_idx] + step
            node[query_idx] = adjacent >> ((adjacent & 1) == near_child)
        query_idx = np.arange(len(node))
        while len(query_idx := query_idx[node[query_idx] < self.leaves]):
            child = 2 * node[query_idx] + near_child
            node[query_idx] = child + step * (self.nodes[child] >= limits[query_idx])
        return node - self.leaves
