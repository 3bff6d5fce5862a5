"""Vectorised byte-pair encoding (BPE) merges over batches of short pieces."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from civicmart.llm.arrays import as_numpy, to_binary_array, sizes_to_offsets
from civicmart.llm.piece_cache import TOKEN_DTYPE

# A batch takes one pass per byte of its longest piece, so longer pieces are best merged separately.
MAX_VECTORISED_LENGTH = 64

_NO_MERGE = (1 << 30) - 1


class MergeTable:
    """A lookup table of BPE merge rules, each given as (left id, right id, rank, merged id)."""

    def __init__(self, merges: Sequence[tuple[int, int, int, int]]) -> None:
        left, right, ranks, merged = np.array(merges, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged

    def merge(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Apply the merge rules and return each piece's token ids as packed bytes.

        ``ids`` holds the pieces' concatenated initial ids and ``sizes`` their lengths. Pieces must
        not be empty. Each pass applies the lowest-ranked, leftmost merge in every piece and removes
        finished pieces from the batch. Only the two ranks adjacent to a merge are recomputed.
        """
        ids = ids.copy()
        piece_indices = np.arange(len(sizes))
        ranks = self._rank(ids, np.roll(ids, -1))
        packed = np.empty(len(sizes), object)
        while len(ids):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            sort_keys = ranks.astype(np.int64) << 32 | np.arange(len(ids))
            best_positions = np.minimum.reduceat(sort_keys, offsets[:-1]) & 0xFFFFFFFF
            can_merge = ranks[best_positions] != _NO_MERGE
            keep_mask = np.repeat(can_merge, sizes)
            finished = (
                ids[~keep_mask].astype(TOKEN_DTYPE),
                sizes_to_offsets(sizes[~can_merge]) * TOKEN_DTYPE.itemsize,
            )
            packed[piece_indices[~can_merge]] = as_numpy(to_binary_array(*finished))

            positions = best_positions[can_merge]
            ids[positions] = self._merged[ranks[positions]]
            ranks[positions] = self._rank(
                ids[positions], ids.take(positions + 2, mode="wrap")
            )
            ranks[positions - 1] = self._rank(ids[positions - 1], ids[positions])
            keep_mask[positions + 1] = False
            ids, ranks = ids[keep_mask], ranks[keep_mask]
            sizes = sizes[can_merge] - 1
            piece_indices = piece_indices[can_merge]
        return packed

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]
