"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from civicmart.llm.arrays import as_numpy, sizes_to_offsets, split_words

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingles, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = as_numpy(words.distinct.cast(pa.large_binary()))
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    n_words = np.bincount(words.owners, minlength=len(texts))
    n_remaining = np.cumsum(n_words)[words.owners] - np.arange(len(hashes))

    windows = hashes
    for shift in range(1, width):
        windows = np.where(
            n_remaining > shift, windows * _HASH_BASE + np.roll(hashes, -shift), windows
        )
    is_complete = n_remaining >= np.minimum(n_words, width)[words.owners]
    shingles = windows.view(np.int64)[is_complete]
    text_ids = words.owners[is_complete]

    for text_shingles in np.split(shingles, np.flatnonzero(np.diff(text_ids)) + 1):
        text_shingles.sort()
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    return shingles[is_distinct], sizes_to_offsets(
        np.bincount(text_ids[is_distinct], minlength=len(texts))
    )
