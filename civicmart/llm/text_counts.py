"""Counts of words, symbols and repetition in each text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicmart.llm.arrays import Words, as_numpy, flatten_bytes, offsets_to_segment_ids

COUNT_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
# Characters that are common in markup and spam and rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_counts(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """Compute the per-text counts, returning one array for each column in ``COUNT_COLUMNS``."""
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    data, offsets = flatten_bytes(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS)).take(data))
    return [
        np.bincount(words.owners, minlength=len(texts)),
        np.bincount(words.owners, word_lengths, len(texts)).astype(np.int64),
        np.diff(np.searchsorted(symbol_positions, offsets)),
        _count_duplicate_lines(texts),
        np.bincount(words.owners[_repeated_window_mask(words)], minlength=len(texts)),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_nonblank = as_numpy(
        pc.not_equal(pc.ascii_trim_whitespace(encoded.dictionary), "")
    )
    line_keys = np.sort(
        (offsets_to_segment_ids(lines.offsets.to_numpy()) << 32 | codes)[
            is_nonblank[codes]
        ]
    )
    return np.bincount(
        line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32, minlength=len(texts)
    )


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owners[:-last_offset] == words.owners[last_offset:])
    fields = [
        words.owners[starts],
        *(words.codes[starts + i] for i in range(REPEAT_WINDOW)),
    ]

    # Use hashes to rule out most windows, then compare the remaining candidates word by word.
    hashes = np.zeros(len(starts), np.uint64)
    for field in fields:
        hashes = (hashes + field.astype(np.uint64)) * _HASH_MULTIPLIER
    candidates = _duplicate_indices(hashes[np.newaxis], np.argsort(hashes))
    windows = np.array([field[candidates] for field in fields])
    repeated_starts = starts[
        candidates[_duplicate_indices(windows, np.lexsort(windows))]
    ]

    mask = np.zeros(len(words.codes), bool)
    mask[repeated_starts[:, np.newaxis] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _duplicate_indices(columns: np.ndarray, sort_order: np.ndarray) -> np.ndarray:
    """Return the indices of matrix columns that occur more than once, given their sort order."""
    sorted_columns = columns[:, sort_order]
    equals_next = (sorted_columns[:, 1:] == sorted_columns[:, :-1]).all(axis=0)
    is_duplicate = np.zeros(len(sort_order), bool)
    is_duplicate[1:] |= equals_next
    is_duplicate[:-1] |= equals_next
    return sort_order[is_duplicate]
