"""Tests that PII is detected and similar non-PII values are ignored. All data is synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicmart.llm import pii
from civicmart.llm.boosting import predict_log_odds, fit_trees
from civicmart.llm.pii_examples import generate_synthetic_examples
from civicmart.llm.pii_features import span_features
from civicmart.llm.pii_spans import (
    Span,
    find_candidate_spans,
    find_strict_spans,
    passes_luhn,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    "x.y",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    ")",
    "1",
    "25",
    "300",
    "1.2",
    "4111111111111111",
]


def reference_spans(text):
    def count_digits(value):
        return len(re.findall("[0-9]", value))

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= count_digits(value) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= count_digits(value) <= 15,
        ),
    }
    matches = (
        (kind, m, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, *(generate_prose(seed, 50) for seed in range(40))]
    )
    return pii.fit_span_model(
        generate_synthetic_examples(with_conflicting_columns(docs, "spans", "spare"))
    )


def redacted(spark, texts, model):
    docs = with_conflicting_columns(
        make_documents(spark, texts), "redacted", "personal_data"
    )
    return [
        row.redacted for row in collect_by_doc_id(pii.find_personal_data(docs, model))
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_strict_spans_match_reference_implementation(text):
    assert find_strict_spans(text) == reference_spans(text)


def test_luhn_validates_check_digit():
    assert [passes_luhn(f"7992 7398 71{digit}") for digit in (2, 3, 4)] == [
        False,
        True,
        False,
    ]


def test_span_features_match_known_values():
    (row,) = span_features(
        ["Tél. 7 (202) 555-2018x 44"], [Span("phone", 7, 21)]
    ).tolist()
    kind = row[:4]
    digit_stats = row[4:15]
    symbol_counts = row[15:27]
    context = row[27:]
    assert kind == [0, 0, 0, 1]
    assert digit_stats == [10, 3, 3, 3, 4, 3, 4, 2, 0, 0, 1]
    assert symbol_counts == [0, 0, 1, 1, 1, 0, 0, 0, 0, 0, 2, 0]
    assert context == [1, 0, 1, 3, 1, 2]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_batched_span_features_match_unbatched(text):
    text += " jo@example.com"
    spans = list(find_candidate_spans(text))
    unbatched = np.vstack([span_features([text], [span]) for span in spans])
    assert (span_features([text] * len(spans), spans) == unbatched).all()


def test_model_detects_pii_missed_by_strict_patterns(spark, model):
    cases = {
        "😀 jo@example.com, 192.0.2.1": "😀 [EMAIL], [IP]",
        "Write to jo [at] example.org soon": "Write to [EMAIL] soon",
        "Call (202) 555-0143 today": "Call [PHONE] today",
        "from 2001:db8::8a2e:7334 at noon": "from [IP] at noon",
        "so +1 (202) 555-0177 4111111111111111 too": "so [PHONE] [CARD] too",
    }
    assert redacted(spark, list(cases), model) == list(cases.values())


def test_hard_negatives_and_edge_case_texts_are_not_redacted(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "It began on 2021-03-04 and lasted from 1999-2004, under licence 4.0.",
        "ISBN 978-3-16-148410-1 lists 12 345 678 items, and pi is 3.1415926535.",
        "Order 7283940516 has the checksum 1d7f9d82e2b490994b85745728a481e8410324e3.",
    ]
    assert redacted(spark, texts, model) == texts


def test_precision_and_recall_on_held_out_examples(spark, model):
    held_out_docs = make_documents(
        spark, [generate_prose(seed, 50, "bb") for seed in range(100)]
    )
    result = pii.find_personal_data(
        generate_synthetic_examples(held_out_docs, n_examples=100), model
    ).collect()
    expected = {(row.text, *span) for row in result for span in row.spans}
    detected = {
        (row.text, *span[:3]): span.certain
        for row in result
        for span in row.personal_data
    }
    model_spans = {span for span, is_strict in detected.items() if not is_strict}
    assert len(expected & set(detected)) > 0.85 * len(expected)
    assert len(model_spans & expected) > max(
        0.95 * len(model_spans), 0.3 * len(expected)
    )


def test_long_texts_are_fully_scanned_in_linear_time(spark, model):
    prefixes = [
        generate_prose(1, 200_000),
        "a" * 300_000,
        "7" * 300_000,
        "a." * 100_000,
        "a@" * 100_000,
    ]
    actual = redacted(
        spark, [f"{prefix} mail jo@example.com" for prefix in prefixes], model
    )
    assert actual == [f"{prefix} mail [EMAIL]" for prefix in prefixes]


def test_handles_empty_input_and_empty_training_set(spark):
    empty_df = make_documents(spark, [])
    examples = generate_synthetic_examples(empty_df, n_examples=3)
    model = pii.fit_span_model(examples.limit(0))
    assert examples.count() == 3
    assert pii.find_personal_data(empty_df, model).collect() == []
    assert "Exchange" not in get_executed_plan(
        pii.find_personal_data(make_documents(spark, ["a"]), model)
    )
    duplicate_texts = ["jo@example.com (202) 555-0143"] * 2
    assert redacted(spark, duplicate_texts, model) == ["[EMAIL] (202) 555-0143"] * 2


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(8, size=(2_000, 4)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 4)
    trees = fit_trees(features[:1_500], labels[:1_500], n_trees=10, depth=3)
    assert ((predict_log_odds(trees, features[1_500:]) > 0) == labels[1_500:]).all()
