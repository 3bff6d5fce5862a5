"""The ids of a ``tokenizers`` file, several times faster than that library gives them for texts.

This is for BPE over bytes that marks word ends and drops white space. There a word's ids don't
depend on its neighbours, so each distinct word is tokenised once. Most are just small letters,
which no normaliser changes and no pre-tokeniser cuts, and those are merged in step.
"""

import json
from collections.abc import Iterator
from functools import partial
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from civicmart.llm.arrays import as_numpy, to_binary_array, flatten_bytes, split_words
from civicmart.llm.merging import MAX_VECTORISED_LENGTH, MergeTable
from civicmart.llm.piece_cache import TOKEN_DTYPE, PieceCache

_PROBE_TEXT = "One,  TWO's naïve.\nÉtés 3.14... straße's (x.) привет 漢字"


class WordTokenizer:
    """A tokenizer with its cache of words. Special tokens' spellings are ordinary text to it."""

    def __init__(self, path: str) -> None:
        settings = json.loads(Tokenizer.from_file(path).to_str())
        bare = {"added_tokens": [], "truncation": None, "padding": None}
        self._library = Tokenizer.from_str(json.dumps(settings | bare))
        vocabulary = settings["model"]["vocab"]
        endings = "", settings["model"].get("end_of_word_suffix") or " "
        unsuitable = ValueError(
            f"{path} is no lower-casing BPE over bytes with word ends."
        )
        try:
            self._byte_ids = np.array(
                [
                    [vocabulary[sign + end] for sign in _bytes_to_unicode()]
                    for end in endings
                ]
            )
        except KeyError:
            raise unsuitable from None
        merges = enumerate(settings["model"]["merges"])
        self._table = MergeTable(
            [
                (vocabulary[a], vocabulary[b], rank, vocabulary[a + b])
                for rank, (a, b) in merges
            ]
        )
        self._cache = PieceCache(self._tokenise, max_bytes=32 << 20)
        if self.encode(pa.array([_PROBE_TEXT]))[0].tobytes() != next(
            self._by_library([_PROBE_TEXT])
        ):
            raise unsuitable

    def share(self, context: SparkContext) -> None:
        """Have each worker load the library's model once, instead of once for every task.

        The library doesn't hand the memory of a dropped model back to the system.
        """
        self._library = context.broadcast(self._library)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's offset in them."""
        words = split_words(_normalise_texts(texts))
        ids, word_offsets = self._cache.encode(words.distinct, words.codes)
        return (
            ids,
            word_offsets[np.searchsorted(words.owners, np.arange(len(texts) + 1))],
        )

    def _tokenise(self, unseen: list[str]) -> np.ndarray:
        words = pa.array(unseen, pa.large_string())
        small = pc.and_(pc.utf8_is_alpha(words), pc.equal(pc.utf8_lower(words), words))
        plain = np.fromiter(
            map(partial(is_normalized, "NFC"), unseen), bool
        ) & as_numpy(small)
        plain &= pc.binary_length(words).to_numpy() <= MAX_VECTORISED_LENGTH

        data, offsets = flatten_bytes(words.filter(plain))
        ids = self._byte_ids[0].take(data)
        ids[offsets[1:] - 1] = self._byte_ids[1].take(data[offsets[1:] - 1])
        packed = np.empty(len(words), object)
        packed[plain] = self._table.merge(ids, np.diff(offsets))
        packed[~plain] = np.fromiter(
            self._by_library(as_numpy(words.filter(~plain))), object
        )
        return packed

    def _by_library(self, texts: list[str]) -> Iterator[bytes]:
        """One by one: for a batch the library starts a thread, with its own memory, per core."""
        library = (
            self._library.value
            if isinstance(self._library, Broadcast)
            else self._library
        )
        for text in texts:
            yield np.array(
                library.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
            ).tobytes()


def _bytes_to_unicode() -> list[str]:
    """The character for each byte: itself if it is printable, or else the next from U+0100 on."""
    signs = sorted(ByteLevel.alphabet())
    spare = (sign for sign in signs if ord(sign) > 0xFF)
    return [chr(byte) if chr(byte) in signs else next(spare) for byte in range(256)]


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Texts with the same ids: in small letters, and with blanks before full stops and commas."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    stops = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    stops = stops[data[stops - 1] - np.uint8(ord("a")) < 26]
    spaced = np.insert(data, stops, ord(" "))
    return to_binary_array(spaced, offsets + np.searchsorted(stops, offsets)).cast(
        pa.string()
    )
