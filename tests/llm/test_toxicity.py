"""Tests for the toxicity classifier chain. All insults and threats are synthetic."""

from random import Random

import numpy as np
import pytest

from civicmart.llm import toxicity
from civicmart.llm.logistic import SparseRows, fit_logistic, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)

CATEGORIES = ["insult", "threat", "severe"]
TOXIC_WORDS = {
    "insult": ["grobnik", "Grobniks", "zwerfel!"],
    "threat": ["krazzle", "(vorpish)"],
}


def make_examples(seeds):
    texts, labels = [], []
    for seed in seeds:
        rng = Random(seed)
        words = generate_prose(seed, rng.randint(20, 120)).split()
        category_flags = [int(rng.random() < 0.3) for _ in TOXIC_WORDS]
        for flag, category_words in zip(category_flags, TOXIC_WORDS.values()):
            for word in rng.choices(category_words, k=2 * flag):
                words.insert(rng.randrange(len(words)), word)
        texts.append(" ".join(words))
        labels.append((len(labels), *category_flags, min(category_flags)))
    return texts, labels


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, insult int, threat int, severe int"
    )


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = make_examples(range(500))
    edge_case_labels = [
        labels[0],
        (1, None, None, None),
        (None, 1, 1, 1),
        (500, 0, None, 0),
        (9999, 1, 1, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*texts, None]), "y0", "terms", "insult"
    )
    return toxicity.fit_chain(
        docs_df,
        with_conflicting_columns(
            make_labels_df(spark, labels + edge_case_labels), "text"
        ),
        CATEGORIES,
    )


def test_predicts_categories_for_held_out_texts(spark, chain):
    texts, labels = make_examples(range(1000, 1300))
    scored_df = toxicity.score_toxicity(
        with_conflicting_columns(make_documents(spark, texts), "severe"), chain
    )
    assert "Exchange" not in get_executed_plan(scored_df)
    assert [
        tuple(row) for row in collect_by_doc_id(scored_df.select("doc_id", *CATEGORIES))
    ] == labels


def test_later_classifiers_use_earlier_categories_as_features(chain):
    insult_weights, threat_weights, severe_weights = (
        classifier.weights for classifier in chain.links
    )
    assert (len(threat_weights), len(severe_weights)) == (
        len(insult_weights) + 1,
        len(insult_weights) + 2,
    )
    assert severe_weights[-2:].min() > severe_weights[: len(chain.terms)].max() > 0


def test_out_of_fold_probabilities_do_not_leak_labels():
    labels = np.random.default_rng(0).integers(2, size=200).astype(float)
    one_hot_features = SparseRows.of(np.eye(200))
    classifier, out_of_fold_probs = toxicity.fit_category_classifier(
        "noise", one_hot_features, 0, labels, np.arange(200) % 4
    )
    assert ((one_hot_features.times(classifier.weights) > 0) == labels).all()
    assert out_of_fold_probs == pytest.approx(0.5)


def test_edge_case_texts_are_not_flagged_and_long_texts_are_not_truncated(spark, chain):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(7, 200_000),
        generate_prose(7, 200_000) + " grobnik, grobniks, zwerfel",
    ]
    rows = collect_by_doc_id(
        toxicity.score_toxicity(make_documents(spark, texts), chain)
    )
    assert [row.doc_id for row in rows if row.insult] == [len(texts) - 1]
    assert rows[0].p_insult == rows[1].p_severe == 0


@pytest.mark.parametrize(
    "labels", [[], [(0, 0, 0, 0)]], ids=["no labels", "no toxic label"]
)
def test_nothing_is_flagged_without_positive_training_examples(spark, labels):
    docs_df = make_documents(spark, ["grobnik"])
    chain = toxicity.fit_chain(docs_df, make_labels_df(spark, labels), CATEGORIES)
    assert not toxicity.score_toxicity(docs_df, chain).first().insult
    assert toxicity.score_toxicity(make_documents(spark, []), chain).collect() == []


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(20_000, 3))
    labels = rng.random(len(features)) < sigmoid(features @ true_weights)
    fitted_weights = fit_logistic(SparseRows.of(features), labels, np.full(3, 0.01))
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)
