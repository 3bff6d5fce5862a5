"""Pack documents into training windows using online sum-of-squares bin packing.

The algorithm (Csirik et al., "On the sum-of-squares algorithm for bin packing") counts the open
windows at each fill level and places each document to minimise the sum of the squared counts. This
keeps gaps of many sizes available, so most documents fit without being split.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.arrays import bounded_slices
from civicmart.llm.execution import SLICE_BYTES, map_batches, sanitise_text
from civicmart.llm.piece_cache import TOKEN_DTYPE
from civicmart.llm.word_tokenizer import WordTokenizer

_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, packed as ``TOKEN_DTYPE``."""

    doc_id: object
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_DTYPE.itemsize

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * TOKEN_DTYPE.itemsize : stop * TOKEN_DTYPE.itemsize]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    min_cut: int = 8,
    max_open: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents, append ``end_id``, and pack them into windows of ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` and ``length`` in the document, ``doc_tokens``,
    ``sequence_id``, ``offset`` in that sequence, and ``ids`` as little-endian 32-bit integers.

    A long document first fills whole windows, and its remainder is bin-packed. When a partition
    ends or ``max_open`` windows are open, the emptiest are split to fill gaps of at least
    ``min_cut`` tokens in the others. Ties between fill levels go to the fullest.

    A null or empty text yields only ``end_id``. Rows with null or duplicate ids are still packed.
    Other columns are dropped. Each partition is sorted and packed independently, so there is no
    shuffle and task retries are deterministic. The tokenizer must be supported by
    ``WordTokenizer``.
    """
    tokenizer = WordTokenizer(tokenizer_path)
    tokenizer.share(docs.sparkSession.sparkContext)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        if (first_batch := next(batches, None)) is None:
            return
        documents = _tokenise_batches(chain([first_batch], batches), tokenizer, end_id)
        windows = fill_windows(documents, capacity, min_cut, max_open)
        for rows in batched(
            _windows_to_rows(windows, first_batch["partition"][0].as_py() << 32), 1024
        ):
            yield list(zip(*rows))

    texts = docs.select(
        F.col(id_column).alias("doc_id"), sanitise_text(text_column).alias("text")
    )
    ordered = texts.sortWithinPartitions("doc_id", "text")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_COLUMNS}"
    return map_batches(
        ordered.withColumn("partition", F.spark_partition_id()), schema, kernel
    )


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids`` and ``offsets`` for attention masks.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little"))
    padded = F.rpad(ids, capacity * TOKEN_DTYPE.itemsize, padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level at which adding ``size`` tokens minimises the sum of squared counts.

    ``counts`` holds the number of open windows at each level up to the capacity. Level 0 means a
    new window. Empty and full windows are excluded from the sum.
    """
    levels = np.append(np.flatnonzero(counts[: len(counts) - size])[::-1], 0)
    cost_increase = np.where(
        levels + size < len(counts) - 1, 2 * counts[levels + size] + 1, 0
    )
    cost_decrease = np.maximum(2 * counts[levels] - 1, 0)
    return int(levels[np.argmin(cost_increase - cost_decrease)])


def fill_windows(
    documents: Iterable[Piece], capacity: int, min_cut: int, max_open: int
) -> Iterator[list[Piece]]:
    """Pack a stream of documents into windows, yielding each window as soon as it is closed."""
    counts = np.zeros(capacity + 1, np.int64)
    windows_by_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def close_if_full(window: list[Piece], level: int) -> Iterator[list[Piece]]:
        if level == capacity:
            yield window
        else:
            windows_by_level[level].append(window)
            counts[level] += 1

    for document in documents:
        for start in range(0, document.length, capacity):
            piece = document.part(start, start + capacity)
            level = best_fill_level(counts, piece.length)
            window = windows_by_level[level].pop() if level else []
            counts[level] -= bool(level)
            yield from close_if_full([*window, piece], level + piece.length)
        if counts.sum() >= max_open:
            *filled_windows, last_window = _flush_open_windows(
                windows_by_level, capacity, min_cut
            )
            windows_by_level.clear()
            counts[:] = 0
            yield from filled_windows
            yield from close_if_full(
                last_window, sum(piece.length for piece in last_window)
            )
    yield from _flush_open_windows(windows_by_level, capacity, min_cut)


def _flush_open_windows(
    windows_by_level: dict[int, list[list[Piece]]], capacity: int, min_cut: int
) -> Iterator[list[Piece]]:
    """Close all open windows, filling gaps in the fullest with pieces from the emptiest."""
    windows = deque(
        window
        for level in sorted(windows_by_level)
        for window in windows_by_level[level]
    )
    while windows:
        window = windows.pop()
        gap = capacity - sum(piece.length for piece in window)
        while windows and gap >= max(min_cut, 1):
            piece = windows[0].pop()
            if piece.length > gap:
                windows[0].append(piece.part(gap, piece.length))
            elif not windows[0]:
                windows.popleft()
            window.append(piece.part(0, gap))
            gap -= window[-1].length
        yield window


def _windows_to_rows(
    windows: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for piece in window:
            doc_id, start, doc_tokens, ids = piece
            yield doc_id, start, piece.length, doc_tokens, sequence_id, offset, ids
            offset += piece.length


def _tokenise_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: WordTokenizer, end_id: int
) -> Iterator[Piece]:
    end_bytes = end_id.to_bytes(TOKEN_DTYPE.itemsize, "little")
    for batch in batches:
        for chunk in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            ids, offsets = tokenizer.encode(batch["text"][chunk])
            for doc_id, token_ids in zip(
                batch["doc_id"][chunk].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                yield Piece(
                    doc_id, 0, len(token_ids) + 1, token_ids.tobytes() + end_bytes
                )
