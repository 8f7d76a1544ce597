"""Document-level text metrics, computed once for both the quality rules and the quality classifier."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from footfall.llm.arrays import (
    occurrences,
    offsets_to_segment_ids,
    find_run_offsets,
    window_hashes,
)
from footfall.llm.batches import apply_to_texts
from footfall.llm.texts import Words, to_code_points, hash_slices, is_space

MEASUREMENTS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "characters in words",
    "n_symbols": "characters out of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three words that the text has more than once",
    "n_letters": "letters and their marks, in any script",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_stops": "characters out of STOPS",
    "n_unprintable": "control, private-use and replacement characters",
    "n_letter_words": "words with a letter",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the most frequent word",
    "n_stutters": "words that equal the word before",
    "longest_word": "characters in the longest word",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end in one of STOPS",
    "n_bullet_lines": "lines that start with one of BULLETS",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# Markup characters, sentence-ending punctuation and list bullets.
SYMBOLS, STOPS, BULLETS = "#*$%&|<>", ".!?…。！？", "-*•‣◦▪–"

_OTHER, _SMALL, _CAPITAL, _DIGIT, _SYMBOL, _STOP, _UNPRINTABLE, _N_CLASSES = range(8)


def measure_text(text: Column | str = "text") -> Column:
    """Return a struct column of all ``MEASUREMENTS``. Every field is 0 for null, empty or blank text."""

    def measure_as_struct(texts: pa.Array) -> pa.Array:
        counts = measure(texts)
        return pa.StructArray.from_arrays(
            [counts[name] for name in MEASUREMENTS], list(MEASUREMENTS)
        )

    return apply_to_texts(
        measure_as_struct, ", ".join(f"{name} bigint" for name in MEASUREMENTS), text
    )


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    return _character_counts(texts, words) | _word_counts(words)


def _character_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    code_points, offsets = to_code_points(texts)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(distinct_code_points[-1] + 1, np.uint8)
    class_lookup[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    classes = class_lookup[code_points]
    class_counts = np.bincount(
        offsets_to_segment_ids(offsets) * _N_CLASSES + classes,
        minlength=len(texts) * _N_CLASSES,
    )
    class_counts = class_counts.reshape(-1, _N_CLASSES).T.copy()

    word_boundaries = np.flatnonzero(np.diff(~is_space(code_points), prepend=False))
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    text_ids = offsets_to_segment_ids(words.bounds)
    has_letter = np.logical_or.reduceat(
        (classes == _SMALL) | (classes == _CAPITAL), starts
    )
    line_offsets = find_run_offsets(
        np.searchsorted(np.flatnonzero(code_points == 10), starts)
    )
    first_pos = starts[line_offsets[:-1]]
    last_pos = ends[line_offsets[1:] - 1] - 1
    line_text_ids = text_ids[line_offsets[:-1]]
    ends_with_dots = (
        (code_points[last_pos] == ord("."))
        & (code_points[last_pos - 1] == ord("."))
        & (code_points[last_pos - 2] == ord("."))
    )
    return {
        "word_chars": _aggregate_per_text(np.add, words, text_ids, ends - starts),
        "longest_word": _aggregate_per_text(np.maximum, words, text_ids, ends - starts),
        "n_letter_words": _aggregate_per_text(np.add, words, text_ids, has_letter),
        "n_symbols": class_counts[_SYMBOL],
        "n_letters": class_counts[_SMALL] + class_counts[_CAPITAL],
        "n_capitals": class_counts[_CAPITAL],
        "n_digits": class_counts[_DIGIT],
        "n_stops": class_counts[_STOP],
        "n_unprintable": class_counts[_UNPRINTABLE],
        "n_lines": np.bincount(line_text_ids, minlength=len(texts)),
        "n_closed_lines": _aggregate_per_text(
            np.add, words, line_text_ids, classes[last_pos] == _STOP
        ),
        "n_bullet_lines": _aggregate_per_text(
            np.add,
            words,
            line_text_ids,
            np.isin(code_points[first_pos], list(map(ord, BULLETS))),
        ),
        "n_ellipsis_lines": _aggregate_per_text(
            np.add,
            words,
            line_text_ids,
            ends_with_dots | (code_points[last_pos] == ord("…")),
        ),
    }


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    text_ids = offsets_to_segment_ids(words.bounds)
    frequencies, is_first_occurrence = occurrences(hashes, text_ids)
    bigram_starts, bigram_text_ids = words.windows(2)

    trigram_starts, trigram_text_ids = words.windows(3)
    repeated_starts = trigram_starts[
        occurrences(window_hashes(hashes, 3)[trigram_starts], trigram_text_ids)[0] > 1
    ]
    in_repeated_trigram = np.zeros(len(hashes), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True

    line_breaks = np.concatenate([[-1], np.flatnonzero(words.data == 10)])
    word_line_ids = np.searchsorted(line_breaks, words.starts)
    first_word_indices = find_run_offsets(word_line_ids)[:-1]
    line_ids = word_line_ids[first_word_indices]
    line_text_ids = text_ids[first_word_indices]
    _, is_first_line_occurrence = occurrences(
        hash_slices(words.data, line_breaks[line_ids - 1] + 1, line_breaks[line_ids]),
        line_text_ids,
    )
    return {
        "n_words": words.counts,
        "n_distinct_words": _aggregate_per_text(
            np.add, words, text_ids, is_first_occurrence
        ),
        "top_word_count": _aggregate_per_text(np.maximum, words, text_ids, frequencies),
        "n_stutters": _aggregate_per_text(
            np.add,
            words,
            bigram_text_ids,
            hashes[bigram_starts] == hashes[bigram_starts + 1],
        ),
        "n_repeat_words": _aggregate_per_text(
            np.add, words, text_ids, in_repeated_trigram
        ),
        "n_dup_lines": _aggregate_per_text(
            np.add, words, line_text_ids, ~is_first_line_occurrence
        ),
    }


def _aggregate_per_text(
    agg_func: np.ufunc, words: Words, text_ids: np.ndarray, values: np.ndarray
) -> np.ndarray:
    aggregates = np.zeros(len(words.counts), np.int64)
    agg_func.at(aggregates, text_ids, values.astype(np.int64, copy=False))
    return aggregates


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character in SYMBOLS:
        return _SYMBOL
    if character in STOPS:
        return _STOP
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    if character == "�" or category in ("Cc", "Co") and not character.isspace():
        return _UNPRINTABLE
    return _DIGIT if category == "Nd" else _OTHER
