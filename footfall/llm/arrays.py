"""NumPy helpers for hashing and for ragged arrays, stored as consecutive segments of one flat array.

``offsets`` always refers to the n + 1 boundaries of n segments.
"""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 output function, a 64-bit bijection."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sliding_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window with ``combine`` in log(window_size) steps. The combined subwindows may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def chain_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix64(left * GOLDEN_GAMMA + right)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    return sliding_reduce(hashes, window_size, chain_hash)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def occurrences(
    hashes: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's count within its segment, and a mask that deduplicates (segment, hash) pairs."""
    keys = hashes + segment_ids.astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    run_offsets = find_run_offsets(keys[order])
    counts = np.empty(len(keys), np.int64)
    distinct_mask = np.zeros(len(keys), bool)
    counts[order] = np.repeat(np.diff(run_offsets), np.diff(run_offsets))
    distinct_mask[order[run_offsets[:-1]]] = True
    return counts, distinct_mask
