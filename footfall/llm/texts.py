"""Vectorized tokenization of text batches into flat arrays, avoiding a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    lengths_to_offsets,
    chain_hash,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_PUNCTUATION_AS_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace.

    ``data`` holds the texts, each starting at its entry in ``offsets`` and followed by a newline. Word i is
    ``data[starts[i]:ends[i]]``, and text t contains the words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = to_utf8(_append_newline(texts))
        word_boundaries = np.flatnonzero(np.diff(~is_space(data), prepend=False))
        starts = word_boundaries[0::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        return from_utf8(
            self.data[~is_space(self.data)], lengths_to_offsets(self.ends - self.starts)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of each sliding window of ``width`` words within a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], n_windows), offsets_to_segment_ids(
            lengths_to_offsets(n_windows)
        )


def is_space(code_units: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (code_units == 32) | ((code_units >= 9) & (code_units <= 13))


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the offsets of the texts, with a newline appended to each text."""
    texts = _append_newline(texts)
    code_points = np.frombuffer(
        str(to_utf8(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace every character that is not a letter, mark or digit with a space."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = to_utf8(lowercased)
    return from_utf8(data.tobytes().translate(_PUNCTUATION_AS_SPACE), offsets)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_slices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = (
        uint64_view[starts[slice_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - offsets, 8)]
    )
    np.add.at(hashes, slice_ids, chain_hash(mix64(blocks), offsets.view(np.uint64)))
    return chain_hash(hashes, lengths.view(np.uint64))


def _append_newline(texts: pa.Array) -> pa.Array:
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return pc.binary_join_element_wise(texts.fill_null(""), empty, newline)
