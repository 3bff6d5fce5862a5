"""Tests for text statistics and the divergence-based quality filter."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicmart.llm import divergence
from civicmart.llm.arrays import split_words
from civicmart.llm.text_counts import text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = ["a ", "a\n", "é#\t", "\n", "\r", "\xa0\x1c"]


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


@pytest.fixture(scope="module")
def references(spark):
    langs = ["aa", "bb", None] * 20 + ["cc"]
    texts = [generate_prose(seed, 300, lang or "dd") for seed, lang in enumerate(langs)]
    docs = make_documents(spark, [*texts, None], lang=[*langs, "aa"])
    return divergence.fit_references(
        with_conflicting_columns(docs, "word", "tally", "n")
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30), min_size=1))
def test_text_counts_match_reference_implementation(fragments):
    texts = pa.array(map("".join, fragments), pa.string())
    counts = np.transpose(text_counts(texts, split_words(texts)))
    assert counts.tolist() == [reference_counts(text) for text in texts.to_pylist()]


def test_jensen_shannon_distance_matches_known_values():
    distances = divergence.jensen_shannon(
        np.array([[4, 0], [0, 2], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))])


def test_references_require_language_label_and_minimum_word_count(references):
    assert [reference.lang for reference in references] == ["aa", "bb"]
    assert references[0].common_words[:2].to_pylist() == ["ta", "ne"]


def test_keeps_prose_and_rejects_junk_regardless_of_language_label(spark, references):
    clean = [
        generate_prose(99, 12),
        generate_prose(98, 60, "bb"),
        generate_prose(97, 300_000),
        generate_prose(99, 12),
    ]
    words = generate_prose(96, 200).split()
    rare_words = [word for word in words if len(word) > 4]
    junk = [
        " ".join(words).upper(),
        "$$$ ".join(words),
        " | ".join(rare_words),
        " ".join(rare_words),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, clean + junk, lang=["bb", None] * 4), "kept", "N_WORDS"
    )
    result = divergence.evaluate_quality(docs, references)
    rows = collect_by_doc_id(result)

    assert "Exchange" not in get_executed_plan(result)
    assert [row.kept for row in rows] == [True] * 4 + [False] * 4
    assert [row.nearest_lang for row in rows[:4]] == ["aa", "bb", "aa", "aa"]
    assert not any(row.base_failed for row in rows)


def test_short_and_repetitive_texts_fail_regardless_of_distance(spark, references):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 50) + "\n" + generate_prose(1, 50)]
    rows = collect_by_doc_id(
        divergence.evaluate_quality(make_documents(spark, texts), references)
    )
    assert all(row.base_failed and not row.kept and not row.diverges for row in rows)
    assert (rows[0].n_words, rows[0].nearest_lang, rows[0].char_distance) == (
        0,
        None,
        None,
    )
    assert (rows[-1].n_dup_lines, rows[-1].n_repeat_words) == (1, 100)


def test_empty_corpus_yields_no_references_and_skips_divergence_check(spark):
    empty_df = make_documents(spark, [], lang=[])
    assert divergence.fit_references(empty_df) == []
    assert divergence.evaluate_quality(empty_df, []).collect() == []
    assert (
        divergence.evaluate_quality(
            make_documents(spark, [generate_prose(1, 99).upper()]), []
        )
        .first()
        .kept
    )


def test_raises_when_max_languages_is_exceeded(spark):
    docs = make_documents(spark, ["a", "b"], lang=["aa", "bb"])
    with pytest.raises(ValueError, match="more than 1 languages"):
        divergence.fit_references(docs, min_words=1, max_languages=1)
