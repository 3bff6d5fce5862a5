"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict pattern matches are always accepted. Loose patterns generate many more candidate spans, which
may overlap. Boosted trees score each candidate on its format and context, and the scores are
calibrated on a holdout set. Each kind uses the lowest threshold that meets the target precision on
that set.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.arrays import as_numpy
from civicmart.llm.boosting import Tree, predict_log_odds, fit_trees
from civicmart.llm.execution import (
    map_batches,
    temp_column_name,
    sanitise_text,
    with_kernel_columns,
)
from civicmart.llm.logistic import SparseRows, fit_logistic, sigmoid
from civicmart.llm.pii_features import span_features
from civicmart.llm.pii_spans import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    find_candidate_spans,
    find_strict_spans,
)

_SPANS = "array<struct<kind: string, start: int, end: int, probability: double, certain: boolean>>"


class SpanModel(NamedTuple):
    """Span classifier: boosted trees, calibration slope and intercept, and per-kind thresholds."""

    trees: list[Tree]
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * predict_log_odds(self.trees, features) + intercept)


def fit_span_model(
    examples: DataFrame,
    *,
    max_candidates: int = 20_000,
    precision: float = 0.98,
    n_trees: int = 60,
    depth: int = 6,
) -> SpanModel:
    """Train a span classifier on fully labelled rows of ``text`` and ``spans``.

    ``generate_synthetic_examples`` produces suitable input. Null spans mean the text has no PII.

    Candidates and their features are computed in Spark, and a hash sample of at most
    ``max_candidates`` is collected to the driver. Candidates from a quarter of the texts are held
    out for calibration. If a kind can't reach ``precision``, none of its candidates are accepted.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            texts, labelled_spans, text_hashes = batch.to_pydict().values()
            ground_truth = {
                (i, Span(span["kind"], span["start"], span["end"]))
                for i, spans in enumerate(labelled_spans)
                for span in spans or ()
            }
            for text_ids, spans, features in _iter_candidate_batches(
                dict(enumerate(texts))
            ):
                labels = [
                    candidate in ground_truth for candidate in zip(text_ids, spans)
                ]
                kinds = [span.kind for span in spans]
                yield [
                    text_hashes[i] for i in text_ids
                ], kinds, features.tolist(), labels

    texts = examples.select(
        sanitise_text("text"), F.array_compact("spans"), F.xxhash64("text")
    )
    schema = "draw long, kind string, features array<double>, label boolean"
    candidates = map_batches(texts.toDF("text", "spans", "draw"), schema, kernel)
    sampled = candidates.sort(F.xxhash64(*candidates.columns)).limit(max_candidates)
    table = sampled.toArrow().to_pandas()
    holdout = table[table["draw"] % 4 == 0]
    train = table[table["draw"] % 4 != 0]
    if holdout.empty or train.empty:
        return SpanModel([], np.zeros(2), dict.fromkeys(KINDS, np.inf))

    trees = fit_trees(
        np.stack(train["features"]), train["label"].values, n_trees=n_trees, depth=depth
    )
    features = np.stack(holdout["features"])
    labels = holdout["label"].values
    kinds = holdout["kind"].values
    scores = np.column_stack([predict_log_odds(trees, features), np.ones(len(holdout))])
    model = SpanModel(
        trees, fit_logistic(SparseRows.of(scores), labels, np.full(2, 0.1)), {}
    )
    probs = model.probabilities(features)
    thresholds = {
        k: _lowest_threshold(probs[kinds == k], labels[kinds == k], precision)
        for k in KINDS
    }
    return model._replace(thresholds=thresholds)


def find_personal_data(
    docs: DataFrame, model: SpanModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``personal_data`` spans and ``redacted`` text, with each span replaced by ``[KIND]``.

    Spans are (kind, start, end, probability, certain), with end-exclusive code point offsets,
    sorted in ``KINDS`` order and then by start. Strict matches are marked ``certain`` and always
    kept. Overlapping candidates are resolved by highest probability, then longest span, then
    earliest start.

    Null or empty texts have no spans and are returned unchanged. Texts are scanned in full, with no
    limit on candidates and no shuffle.
    """

    def kernel(texts: pa.Array) -> tuple[list, list]:
        matched_rows = np.flatnonzero(
            as_numpy(pc.match_substring_regex(texts, PREFILTER_PATTERN))
        )
        matched_texts = dict(
            zip(matched_rows.tolist(), as_numpy(texts.take(matched_rows)))
        )
        accepted = _filter_candidates(matched_texts, model)
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        for i, text in matched_texts.items():
            spans[i] = _select_spans(text, accepted[i])
            redacted[i] = _redact_spans(text, spans[i]) if spans[i] else None
        return spans, redacted

    temp_column = temp_column_name()
    schema = f"personal_data {_SPANS}, {temp_column} string"
    annotated = with_kernel_columns(docs, sanitise_text(text_column), schema, kernel)
    return annotated.withColumn("redacted", F.coalesce(temp_column, text_column)).drop(
        temp_column
    )


def _lowest_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Return the lowest threshold of at least 0.5 that meets ``precision``, or infinity if none."""
    for threshold in np.arange(50, 100) / 100:
        if (probs >= threshold).any() and labels[
            probs >= threshold
        ].mean() >= precision:
            return float(threshold)
    return np.inf


def _iter_candidate_batches(
    texts: dict[int, str],
) -> Iterator[tuple[tuple, tuple, np.ndarray]]:
    """Yield candidates from all texts in batches of (text ids, spans, features)."""
    candidates = (
        (i, span) for i, text in texts.items() for span in find_candidate_spans(text)
    )
    for batch in batched(candidates, 4096):
        text_ids, spans = zip(*batch)
        yield text_ids, spans, span_features([texts[i] for i in text_ids], spans)


def _filter_candidates(
    texts: dict[int, str], model: SpanModel
) -> dict[int, list[tuple[Span, float]]]:
    """Return each text's (span, probability) pairs that meet the threshold for their kind."""
    accepted: dict[int, list] = {i: [] for i in texts}
    for text_ids, spans, features in _iter_candidate_batches(texts):
        for i, span, prob in zip(
            text_ids, spans, model.probabilities(features).tolist()
        ):
            if prob >= model.thresholds[span.kind]:
                accepted[i].append((span, prob))
    return accepted


def _select_spans(text: str, accepted: list[tuple[Span, float]]) -> list[tuple]:
    ranked = sorted(
        accepted,
        key=lambda pair: (-pair[1], pair[0].start - pair[0].end, pair[0].start),
    )
    candidates = [(*span, 1.0, True) for span in find_strict_spans(text)]
    candidates += [(*span, prob, False) for span, prob in ranked]
    covered, selected = np.zeros(len(text), bool), []
    for candidate in candidates:
        _, start, end, _, certain = candidate
        if certain or not covered[start:end].any():
            covered[start:end] = True
            selected.append(candidate)
    return sorted(selected, key=lambda span: (KINDS.index(span[0]), span[1]))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    """Replace spans with ``[KIND]``. Overlapping spans merge into the first one's placeholder."""
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
