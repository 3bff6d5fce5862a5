"""Tests that byte-level BPE encoding matches tiktoken and decoding restores the original bytes."""

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from civicmart.llm import byte_bpe, jobs
from civicmart.llm.pretokenise import PreTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SPLITTER = PreTokenizer()


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(jobs.vocabulary_path(jobs.BYTE_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text("'''   \n\t\xa0strevmldSx1½.é漢😀\x1c", max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenizer_matches_reference_regex(texts):
    pieces, offsets = SPLITTER.split(pa.array(texts))
    actual = [
        pieces[a:b].cast(pa.string()).to_pylist() for a, b in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


def test_merges_match_tiktoken_across_piece_lengths(ranks, library):
    rng = np.random.default_rng(1)
    words = [
        "".join(rng.choice(list("aaaeinst"), size)) for size in [*range(1, 150)] * 5
    ]
    merged = byte_bpe.PairMerger(ranks).merge([word.encode() for word in words])
    actual = [np.frombuffer(ids, "<u4").tolist() for ids in merged]
    assert actual == library.encode_ordinary_batch(words)


def test_edge_case_and_long_texts_round_trip(spark, ranks, library):
    unicode_sample = "".join(
        chr(code) for code in range(1, 0x33000, 7) if not 0xD800 <= code < 0xE000
    )
    long_texts = [generate_prose(1, 200_000, "bb"), "ab" * 5_000, " " * 5_000 + "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "we'll <|endoftext|>",
        unicode_sample,
        *long_texts,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "token_ids", "Decoded"
    )
    result = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)

    assert "Exchange" not in get_executed_plan(result)
    for row, text in zip(collect_by_doc_id(result), texts, strict=True):
        assert row.token_ids == library.encode_ordinary(text or "")
        assert (row.text, row.decoded, row.key) == (
            text,
            (text or "").encode(),
            "clash",
        )
        sizes = map(len, library.decode_tokens_bytes(row.token_ids))
        assert row.token_ends == np.cumsum(list(sizes)).tolist()


def test_decode_skips_unknown_and_null_ids(spark, ranks):
    rows = [(None,), ([],), ([None, ranks[b"a"], 50_256, -1, 10**9],)]
    decoded = byte_bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>"), ranks
    )
    assert [row.decoded for row in decoded.collect()] == [b"", b"", b"a"]


def test_invalid_bytes_are_encoded_as_the_replacement_character(spark, ranks):
    # Synthetic text containing invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        byte_bpe.decode(byte_bpe.encode(invalid_df, ranks), ranks).first().decoded
        == "a�b".encode()
    )


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(make_documents(spark, []), ranks), ranks
        ).collect()
        == []
    )
