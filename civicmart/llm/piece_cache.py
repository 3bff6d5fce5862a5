"""Per-task cache that avoids re-tokenising repeated pieces of text."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicmart.llm.arrays import as_numpy, flatten_bytes

TOKEN_DTYPE = np.dtype("<u4")


class PieceCache:
    """Cache the ``tokenise`` output for each piece: token ids packed as ``TOKEN_DTYPE`` bytes.

    The cache is cleared once its estimated size exceeds ``max_bytes``. Results are unaffected.
    """

    _ENTRY_BYTES = 150

    def __init__(
        self, tokenise: Callable[[list], Iterable[bytes]], max_bytes: int = 96 << 20
    ):
        self._tokenise = tokenise
        self._max_bytes = max_bytes
        self._known: dict[str | bytes, bytes] = {}
        self._held = 0

    def encode(
        self, dictionary: pa.Array, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``dictionary[indices]`` and each piece's offset."""
        if self._held > self._max_bytes:
            self._known, self._held = {}, 0
        pieces = as_numpy(dictionary)
        ids = pa.array(list(map(self._known.get, pieces)), pa.large_binary())
        if misses := pieces[as_numpy(ids.is_null())].tolist():
            encoded = list(self._tokenise(misses))
            self._known.update(zip(misses, encoded, strict=True))
            self._held += self._ENTRY_BYTES * len(misses) + sum(
                map(len, misses + encoded)
            )
            ids = pc.replace_with_mask(ids, ids.is_null(), pa.array(encoded, ids.type))
        data, offsets = flatten_bytes(ids.take(indices))
        return data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize
