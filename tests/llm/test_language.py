"""Tests for language identification on held-out and mixed-language texts."""

import numpy as np
import pytest

from civicmart.llm import language
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)


def predict_languages(spark, texts, model):
    docs = with_conflicting_columns(make_documents(spark, texts), "lang_pred")
    return collect_by_doc_id(language.identify_languages(docs, model))


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 10 + ["aa"] * 100
    texts = [generate_prose(seed, 80, lang) for seed, lang in enumerate(langs)]
    docs = make_documents(
        spark,
        [*texts, texts[0], None, "12", "word"],
        lang=[*langs, "aa", "aa", "zz", None],
    )
    return language.fit_languages(
        with_conflicting_columns(docs, "margins"), examples_per_language=30
    )


def test_identifies_language_of_held_out_texts_across_lengths(spark, model):
    cases = [(lang, size) for lang in SYLLABLES for size in (5, 50, 500)] + [
        ("dd", 150_000)
    ]
    rows = predict_languages(
        spark, [generate_prose(900 + size, size, lang) for lang, size in cases], model
    )
    assert model.languages == list(SYLLABLES)
    assert [row.lang_pred for row in rows] == [lang for lang, _ in cases]
    assert all(0.8 < row.score <= 1 and not row.ambiguous for row in rows)


def test_predicts_dominant_language_and_flags_even_mix_as_ambiguous(spark, model):
    texts = [
        generate_prose(1, 10 * pct, "aa") + generate_prose(2, 1000 - 10 * pct, "cc")
        for pct in range(101)
    ]
    rows = predict_languages(spark, texts, model)
    assert (rows[20].lang_pred, rows[80].lang_pred) == ("cc", "aa")
    ambiguous_rows = [row for row in rows if row.ambiguous]
    assert ambiguous_rows and all(
        35 < row.doc_id < 65 and row.score < 0.6 for row in ambiguous_rows
    )


def test_texts_without_letters_are_undetermined_and_rows_are_scored_independently(
    spark, model
):
    texts = [None, "", "12 ½ 😀", "tane", "sch", "tane", "ба", "TANE"]
    result = language.identify_languages(
        make_documents(spark, texts).coalesce(1), model
    )
    predictions = [
        (row.lang_pred, row.score, row.ambiguous) for row in collect_by_doc_id(result)
    ]
    assert "Exchange" not in get_executed_plan(result)
    assert predictions[:3] == [("und", 0, False)] * 3
    assert predictions[3] == predictions[5] == predictions[7]


@pytest.mark.parametrize("n_languages", [4, 6, 30])
def test_decoding_corrects_bit_errors(n_languages):
    codewords = language.choose_codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    margins = codewords.copy()
    margins[:, : (distances.min() - 1) // 2] *= -1
    model = language.LanguageModel([], codewords, np.ones_like(codewords), None, None)
    assert distances.min() >= 4
    assert language.codeword_losses(margins, model).argmin(axis=1).tolist() == [
        *range(n_languages)
    ]


def test_tie_breaks_alphabetically_and_is_flagged_ambiguous(spark):
    model = language.fit_languages(
        make_documents(spark, ["same", "same"], lang=["bb", "aa"])
    )
    (row,) = predict_languages(spark, ["same"], model)
    assert (row.lang_pred, row.score, row.ambiguous) == ("aa", 0.5, True)


def test_handles_empty_and_single_language_models(spark):
    empty_df = make_documents(spark, [], lang=[])
    empty_model, single_lang_model = map(
        language.fit_languages, [empty_df, make_documents(spark, ["word"], lang=["aa"])]
    )
    assert language.identify_languages(empty_df, empty_model).collect() == []
    assert [
        row.lang_pred for row in predict_languages(spark, ["other"], empty_model)
    ] == ["und"]
    assert [
        row.lang_pred
        for row in predict_languages(spark, ["other", "1"], single_lang_model)
    ] == ["aa", "und"]
