"""Convert texts to flat arrays of bytes, code points or words for vectorised processing."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SURROGATES = slice(0xD800, 0xE000)


class Words(NamedTuple):
    """Dictionary-encoded words in order: ``codes`` index ``distinct``, ``owners`` index texts."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into non-empty words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = codes != pc.index(encoded.dictionary, "").as_py()
    return Words(
        encoded.dictionary,
        codes[non_empty],
        offsets_to_segment_ids(word_lists.offsets.to_numpy())[non_empty],
    )


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; oversized items get their own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_histograms(
    segment_ids: np.ndarray, bins: np.ndarray, n_segments: int, n_bins: int
) -> np.ndarray:
    """Return a matrix of bin counts with one row per segment."""
    counts = np.bincount(segment_ids * n_bins + bins, minlength=n_segments * n_bins)
    return counts.reshape(n_segments, n_bins)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and value offsets of a string or binary array without nulls."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values, with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat code points and per-text offsets of a string array without nulls."""
    utf32_bytes = str(flatten_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def all_unicode_characters() -> pa.Array:
    """Return one string per code point, for building lookup tables with Arrow predicates."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = ord("\N{REPLACEMENT CHARACTER}")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(is_utf8_start_byte(data)), len(data))
    return to_binary_array(data, offsets).cast(pa.string())


def build_letter_mask() -> np.ndarray:
    """Build a mask, indexed by code point, that is true for letters."""
    return as_numpy(pc.utf8_is_alpha(all_unicode_characters()))


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert to NumPy, allowing a copy because booleans and strings don't support zero-copy."""
    return values.to_numpy(zero_copy_only=False)
