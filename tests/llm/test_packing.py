"""Tests that sequence packing includes every token exactly once and nearly fills the windows."""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from civicmart.llm import jobs, packing
from civicmart.llm.word_tokenizer import WordTokenizer
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return jobs.vocabulary_path(jobs.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    hf_tokenizer = Tokenizer.from_file(path)
    hf_tokenizer.encode_special_tokens = True
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer(path):
    return WordTokenizer(path)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("  \n.,.'sAbeÉéΣİß1-漢́가\xa0\x1c") | st.text(), min_size=1))
def test_per_word_encoding_matches_hugging_face_tokenizer(tokenizer, ids_of, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_shared_model_is_not_serialised_with_tasks(spark, path, ids_of):
    tokenizer = WordTokenizer(path)
    assert b'"merges":' in cloudpickle.dumps(tokenizer)
    tokenizer.share(spark.sparkContext)
    assert b'"merges":' not in cloudpickle.dumps(tokenizer)

    texts = [f"Room {number}'s door" for number in range(8)]
    texts_rdd = spark.sparkContext.parallelize(texts, len(texts))
    actual = texts_rdd.map(
        lambda text: tokenizer.encode(pa.array([text]))[0].tolist()
    ).collect()
    assert actual == list(map(ids_of, texts))


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer(jobs.vocabulary_path("byte_bpe_50k.json"))


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=9, max_size=9), st.integers(1, 10))
def test_best_fill_level_minimises_sum_of_squares(open_windows, size):
    counts = np.array([0, *open_windows, 0])

    def compute_cost(level):
        new_counts = counts.copy()
        new_counts[level] -= 1
        new_counts[level + size] += 1
        return (new_counts[1:-1] ** 2).sum(), -level

    feasible_levels = [
        level for level in range(11 - size) if level == 0 or counts[level]
    ]
    assert packing.best_fill_level(counts, size) == min(
        feasible_levels, key=compute_cost
    )


@pytest.mark.parametrize("max_open", [5, 4096])
def test_packing_is_lossless_and_fills_windows(spark, path, ids_of, max_open):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_prose(0, 20_000),
        *(generate_prose(n, n % 60) for n in range(300)),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "partition", "offset")
    result = packing.pack_documents(
        docs, path, end_id=1, capacity=256, max_open=max_open
    )
    pieces = result.collect()

    assert "Exchange" not in get_executed_plan(result)
    rebuilt = [[] for _ in texts]
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, 4 * piece.length) == (
            len(rebuilt[piece.doc_id]),
            len(piece.ids),
        )
        rebuilt[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert rebuilt == [[*ids_of(text), 1] for text in texts]
    assert all(piece.doc_tokens == len(rebuilt[piece.doc_id]) for piece in pieces)

    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 256
    assert sequence_lengths.total() > 0.98 * 256 * len(sequence_lengths)


def test_short_documents_are_rarely_split():
    sizes = np.random.default_rng(0).integers(50, 1500, 5_000)
    stream = (
        packing.Piece(doc_id, 0, size, bytes(4 * size))
        for doc_id, size in enumerate(sizes)
    )
    windows = list(packing.fill_windows(stream, 2048, min_cut=8, max_open=4096))
    doc_ids = sorted(piece.doc_id for window in windows for piece in window)
    assert sum(len(list(pieces)) > 1 for _, pieces in groupby(doc_ids)) < 0.03 * len(
        sizes
    )
    assert sizes.sum() > 0.998 * 2048 * len(windows)


def test_packs_duplicate_rows_and_null_ids_regardless_of_input_order(spark, path):
    rows = [(7, "a b"), (7, "a b"), (None, "c"), (None, None), (3, "d e f")]

    def pack_rows(input_rows):
        docs = make_documents(
            spark,
            [text for _, text in input_rows],
            doc_id=[doc_id for doc_id, _ in input_rows],
        )
        return packing.pack_documents(docs.coalesce(1), path, end_id=1, capacity=6)

    lengths = collect_sorted_rows(pack_rows(rows), "doc_id", "length")
    assert lengths == [(None, 1), (None, 2), (3, 4), (7, 3), (7, 3)]
    assert collect_sorted_rows(pack_rows(rows)) == collect_sorted_rows(
        pack_rows(rows[::-1])
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, path, ids_of
):
    docs = make_documents(spark, ["a b c", "d e f g h"]).coalesce(1)
    pieces = packing.pack_documents(docs, path, end_id=1, capacity=8)
    sequences = collect_sorted_rows(
        packing.assemble_sequences(pieces, capacity=8, pad_id=9), "n_tokens", "ids"
    )
    actual = [np.frombuffer(ids, "<u4").tolist() for _, ids in sequences]
    assert actual == [[*ids_of("a b c"), 1], [*ids_of("d e f g h"), 1, 9, 9]]


def test_empty_input_returns_no_rows(spark, path):
    assert (
        packing.pack_documents(make_documents(spark, []), path, end_id=1).collect()
        == []
    )
