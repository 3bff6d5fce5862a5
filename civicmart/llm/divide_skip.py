"""T-occurrence search: find the sets in a block that are in at least T of a probe's posting lists.

Implements DivideSkip (Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate
string searches"). All but the L longest lists are merged with a heap. Only sets that occur at
least T - L times in those short lists are then looked up in the long lists, by binary search.
"""

import heapq
from math import log2

import numpy as np

# Cost of a binary search probe relative to a heap operation, used to choose L.
_PROBE_COST = 0.005


class InvertedIndex:
    """Maps each element to the ids of the sets that contain it.

    Posting lists are stored as runs of consecutive ids, since near-duplicates produce long runs.
    Set s in list e has position ``e * stride + s``, and ``_bounds`` holds the start and end of
    every run in sorted order. A position is therefore in a list if and only if an odd number of
    bounds are less than or equal to it.
    """

    def __init__(self, elements: np.ndarray, set_ids: np.ndarray) -> None:
        self._elements, list_ids, self._lengths = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        self._stride = int(set_ids.max()) + 2
        positions = np.sort(list_ids * self._stride + set_ids)
        run_breaks = np.diff(positions) != 1
        starts = positions[np.append(True, run_breaks)]
        ends = positions[np.append(run_breaks, True)] + 1
        self._bounds = np.column_stack([starts, ends]).ravel()
        list_starts = np.arange(len(self._lengths) + 1) * self._stride
        self._first_bound = self._bounds.searchsorted(list_starts)
        # Encode each bound for the heap merge as 2 * set id, plus one if it ends a run.
        self._events = (
            self._bounds % self._stride * 2 + np.arange(len(self._bounds)) % 2
        ).tolist()

    def search(
        self, probe: np.ndarray, min_overlap: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return set ids below ``id_limit`` that meet ``min_overlap``, and their overlap counts."""
        indices = self._elements.searchsorted(probe)
        list_ids = indices[self._elements.take(indices, mode="clip") == probe]
        if len(list_ids) < min_overlap or not id_limit:
            return list_ids[:0], list_ids[:0]
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * log2(self._lengths[list_ids[0]]) + 1)),
        )

        short_list_counts = self._merge(list_ids[n_long:])[:id_limit]
        candidates = np.flatnonzero(short_list_counts >= min_overlap - n_long)
        positions = list_ids[:n_long, np.newaxis] * self._stride + candidates
        overlaps = short_list_counts[candidates] + (
            self._bounds.searchsorted(positions, "right") & 1
        ).sum(0)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _merge(self, list_ids: np.ndarray) -> np.ndarray:
        """Count how many of the given lists contain each set, up to the highest set id present."""
        spans = zip(
            self._first_bound[list_ids].tolist(),
            self._first_bound[list_ids + 1].tolist(),
        )
        events = np.fromiter(
            heapq.merge(*(self._events[start:end] for start, end in spans)), np.int64
        )
        open_runs = np.append(0, np.cumsum(1 - 2 * (events[:-1] & 1)))
        return np.repeat(open_runs, np.diff(events >> 1, prepend=0))
