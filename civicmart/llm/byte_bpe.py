"""Byte-level BPE encoding and decoding using a tiktoken-format ranks file."""

import base64
import heapq
from array import array
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
)
from civicmart.llm.execution import sanitise_text, with_kernel_columns
from civicmart.llm.merging import MAX_VECTORISED_LENGTH, MergeTable
from civicmart.llm.piece_cache import TOKEN_DTYPE, PieceCache
from civicmart.llm.pretokenise import PreTokenizer


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary where each line has a Base64 token and its rank, which is also its id."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    *,
    and_decode: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and ``token_ends``, the exclusive end byte offset of each token.

    Any slice of ids decodes to the bytes between two such offsets. Null and empty texts have no
    tokens, long texts are never truncated, and special tokens are treated as ordinary text. When
    pairs tie on rank, the leftmost is merged first. No shuffle is required.

    With ``and_decode``, also add the output of ``decode`` without a second Python worker.
    """
    pre_tokenizer = PreTokenizer()
    cache = PieceCache(PairMerger(ranks).merge)
    tokens = _tokens_by_id(ranks)
    token_lengths = pc.binary_length(tokens).to_numpy()

    def kernel(texts: pa.Array) -> list[pa.Array]:
        pieces, first_piece_indices = pre_tokenizer.split(texts)
        dict_encoded = pieces.dictionary_encode()
        ids, piece_offsets = cache.encode(
            dict_encoded.dictionary, dict_encoded.indices.to_numpy()
        )
        offsets = piece_offsets[first_piece_indices]
        byte_offsets = sizes_to_offsets(token_lengths.take(ids))
        ends = byte_offsets[1:] - np.repeat(
            byte_offsets[offsets[:-1]], np.diff(offsets)
        )
        encoded = [
            to_list_array(ids.view(np.int32), offsets),
            to_list_array(ends.astype(np.int32), offsets),
        ]
        return [*encoded, *_decode_ids(tokens, encoded[0])] if and_decode else encoded

    schema = (
        "token_ids array<int>, token_ends array<int>" + ", decoded binary" * and_decode
    )
    return with_kernel_columns(docs, sanitise_text(text_column), schema, kernel)


def decode(
    df: DataFrame, ranks: dict[bytes, int], *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column.

    The result is valid UTF-8 only if the ids start and end on character boundaries. Null lists,
    null ids and out-of-vocabulary ids, such as those of special tokens, decode to empty bytes.
    """
    kernel = partial(_decode_ids, _tokens_by_id(ranks))
    return with_kernel_columns(
        df, F.coalesce(F.col(ids_column), F.array()), "decoded binary", kernel
    )


def _decode_ids(tokens: pa.Array, id_lists: pa.Array) -> list[pa.Array]:
    unknown_id = len(tokens) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    data, byte_offsets = flatten_bytes(
        tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    )
    offsets = id_lists.offsets.to_numpy()
    return [to_binary_array(data, byte_offsets[offsets - offsets[0]])]


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup array with a trailing empty entry for unknown ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank, b"") for rank in range(max(tokens) + 2)], pa.large_binary()
    )


class PairMerger:
    """Repeatedly merges the lowest-ranked adjacent token pair in a piece until no merge applies."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank, rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._table = MergeTable(merges)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Apply BPE merges and return the packed token ids of each piece."""
        short_pieces = [
            p
            for p in pieces
            if len(p) <= MAX_VECTORISED_LENGTH and p not in self._ranks
        ]
        data, offsets = flatten_bytes(pa.array(short_pieces, pa.large_binary()))
        merged = dict(
            zip(
                short_pieces,
                self._table.merge(self._byte_ids.take(data), np.diff(offsets)),
            )
        )
        return [merged.get(piece) or self._merge_by_heap(piece) for piece in pieces]

    def _merge_by_heap(self, piece: bytes) -> bytes:
        """Merge a piece of any length, such as a genome, using flat arrays and an integer heap."""
        if piece in self._ranks:
            return self._ranks[piece].to_bytes(TOKEN_DTYPE.itemsize, "little")
        # Per byte offset: end of the token starting there (or 0), start of the token ending there.
        token_ends = array("i", range(1, len(piece) + 1))
        token_starts = array("i", range(-1, len(piece)))
        merge_heap: list[int] = []

        def get_pair_rank(start: int) -> int | None:
            split = token_ends[start]
            return (
                self._ranks.get(piece[start : token_ends[split]])
                if 0 < split < len(piece)
                else None
            )

        def push_candidate(start: int) -> None:
            if start >= 0 and (rank := get_pair_rank(start)) is not None:
                heapq.heappush(merge_heap, rank << 32 | start)

        for start in range(len(piece)):
            push_candidate(start)
        while merge_heap:
            rank, start = divmod(heapq.heappop(merge_heap), 1 << 32)
            if get_pair_rank(start) == rank:
                split = token_ends[start]
                end = token_ends[split]
                token_ends[start], token_ends[split], token_starts[end] = end, 0, start
                push_candidate(token_starts[start])
                push_candidate(start)
        ids = (
            self._ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        )
        return np.fromiter(ids, TOKEN_DTYPE).tobytes()
