"""A word-level FM-index over one shard of texts, with matching statistics computed by backward search.

The Burrows-Wheeler transform is stored in a wavelet tree; the word sequence and suffix array are discarded.
A match that cannot be extended is shortened using the longest common prefix (LCP) array
(Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal exact matches on compressed
full-text indexes", 2010).
"""

import numpy as np
import pyarrow.compute as pc

from footfall.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)
from footfall.llm.succinct import MinSegmentTree, WaveletTree
from footfall.llm.texts import Words


class FMIndex:
    """Index for exact matches of up to ``depth`` consecutive words. Each indexed text has an integer owner id."""

    def __init__(self, words: Words, owners: np.ndarray, depth: int):
        encoded = words.strings().dictionary_encode()
        self.depth = depth
        self.vocabulary = encoded.dictionary
        token_ids = np.insert(
            encoded.indices.to_numpy(), words.bounds[1:], len(self.vocabulary)
        )
        counts = np.bincount(token_ids)
        self.symbol_of = np.argsort(np.argsort(-counts))
        self.first_row = lengths_to_offsets(-np.sort(-counts))

        symbols = self.symbol_of[token_ids]
        suffix_array, lcp = _sort_rotations(symbols, depth)
        self.owners, text_owners = np.unique(owners, return_inverse=True)
        word_owners = np.repeat(
            text_owners.astype(np.min_scalar_type(len(self.owners))), words.counts + 1
        )
        self.transform = WaveletTree(symbols[suffix_array - 1])
        self.shared = MinSegmentTree(np.pad(lcp, 1).astype(np.min_scalar_type(depth)))
        self.row_owners = MinSegmentTree(word_owners[suffix_array])

    def matching_statistics(
        self, words: Words, before: np.ndarray, at_least: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each word, and the minimum owner id of that match.

        A text matches only indexed texts whose owner id is less than its entry in ``before``. All texts are
        searched backward in lockstep. A search terminates early once no further match can reach
        ``at_least`` words, leaving the remaining lengths at 0.
        """
        token_ids = (
            pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        )
        lengths = np.zeros(len(token_ids), np.int64)
        owners = np.zeros(len(token_ids), np.int64)
        start = words.bounds[:-1]
        pos = words.bounds[1:] - 1
        limit = np.searchsorted(self.owners, before)
        rows = np.outer([0, self.first_row[-1]], np.ones_like(pos))
        length = np.zeros_like(pos)

        while len(
            active := np.flatnonzero(
                (pos >= start) & (pos - start + 1 + length >= at_least)
            )
        ):
            start = start[active]
            pos = pos[active]
            limit = limit[active]
            length = length[active]
            rows = rows.take(active, axis=1)
            symbols = self.symbol_of[token_ids[pos]]
            extended = self.first_row[symbols] + self.transform.rank(symbols, rows)
            min_owner = self.row_owners.minimum(*extended)
            matched = (min_owner < limit) & (token_ids[pos] >= 0)

            rows = np.where(matched, extended, rows)
            length = length + matched
            lengths[pos[matched]], owners[pos[matched]] = (
                length[matched],
                min_owner[matched],
            )
            pos = pos - (matched | (length == 0))
            prefix_length = np.where(
                matched,
                np.minimum(length, self.depth - 1),
                self.shared.values[rows].max(axis=0),
            )
            self._widen(rows, length, prefix_length)
            length = prefix_length
        return lengths, self.owners[owners]

    def _widen(
        self, rows: np.ndarray, length: np.ndarray, prefix_length: np.ndarray
    ) -> None:
        """Widen each match's suffix array interval, in place, to that of its first ``prefix_length`` words."""
        rows[:, prefix_length == 0] = [[0], [self.first_row[-1]]]
        truncated = np.flatnonzero((prefix_length > 0) & (prefix_length < length))
        rows[0, truncated] = self.shared.nearest_below(
            rows[0, truncated], prefix_length[truncated], -1
        )
        rows[1, truncated] = self.shared.nearest_below(
            rows[1, truncated], prefix_length[truncated], 1
        )


def _sort_rotations(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort rotations by their first ``depth`` symbols. Return the order and the LCP array, capped at ``depth``."""
    size = len(symbols)
    ranks = [symbols.astype(np.int32)]
    order = np.argsort(symbols)
    while (width := 1 << (len(ranks) - 1)) < depth:
        keys = ranks[-1].astype(np.int64) * size + np.roll(ranks[-1], -width)
        order = np.argsort(keys)
        ranks.append(np.empty(size, np.int32))
        ranks[-1][order] = offsets_to_segment_ids(find_run_offsets(keys[order]))

    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        equal = rank.take(order[:-1] + lcp, mode="wrap") == rank.take(
            order[1:] + lcp, mode="wrap"
        )
        lcp += equal * (1 << level)
    return order, np.minimum(lcp, depth)
