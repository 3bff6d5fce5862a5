"""End-to-end job tests on sample tables, using reference implementations and held-out labels."""

from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from civicmart.llm import jobs, toxicity
from tests.comparing import collect_sorted_rows
from tests.llm import (
    test_divergence,
    test_jaccard_join,
    test_pii,
    test_pivot_search,
    test_secret_ledger,
)
from tests.llm.corpus import collect_by_doc_id


@pytest.fixture(scope="module")
def texts(small_dir):
    return (
        pd.read_parquet(f"{small_dir}/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_document_quality(spark, medium_dir):
    result = jobs.evaluate_document_quality(spark, medium_dir).toPandas()
    result = result.merge(pd.read_parquet(f"{medium_dir}/documents.parquet"))
    counts = result[
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ]
    assert counts.values.tolist() == list(
        map(test_divergence.reference_counts, result.text)
    )
    labelled = result[~result.base_failed].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    junk_pass_rate, clean_pass_rate = labelled.groupby("quality").kept.mean()
    assert junk_pass_rate < 0.2 and clean_pass_rate > 0.99


def test_nearest_vectors(spark, small_dir):
    vectors = (
        pd.read_parquet(f"{small_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    matrix = np.floor(64 * np.stack(vectors).astype(float))
    expected = test_pivot_search.brute_force_knn(matrix, range(0, len(matrix), 20), 20)
    assert collect_sorted_rows(jobs.find_nearest_vectors(spark, small_dir)) == expected


def test_corpus_packing(spark, small_dir, texts):
    pieces = jobs.pack_corpus(spark, small_dir).toPandas()
    by_document = pieces.groupby("doc_id")
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert by_document.length.sum().eq(by_document.doc_tokens.max()).sum() == len(texts)
    assert sequence_lengths.max() == 2048 and (sequence_lengths < 2040).sum() <= 1


def test_token_round_trip(spark, small_dir, texts):
    rows = collect_by_doc_id(jobs.run_token_round_trip(spark, small_dir))
    assert [row.decoded_sha256 for row in rows] == list(map(sha256_hex, texts))


def test_toxicity_on_held_out_labels(spark, medium_dir):
    docs, labels = (
        jobs.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    chain = toxicity.fit_chain(docs, labels.where("doc_id % 4 > 0"), ["toxic"])
    held_out = labels.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth")
    predictions = (
        toxicity.score_toxicity(docs, chain).join(held_out, "doc_id").toPandas()
    )
    assert (predictions.toxic == predictions.truth).mean() > max(
        0.93, 1 - predictions.truth.mean()
    )
    assert jobs.score_document_toxicity(spark, medium_dir).count() == docs.count()


@pytest.mark.parametrize(
    ("job", "plain"),
    [
        (jobs.detect_pii_spans, test_pii.reference_spans),
        (jobs.scan_document_secrets, test_secret_ledger.reference_scan),
    ],
)
def test_span_reports(spark, small_dir, texts, job, plain):
    for row, text in zip(collect_by_doc_id(job(spark, small_dir)), texts, strict=True):
        spans = [":".join(map(str, span)) for span in plain(text)]
        assert (sum(row[1:-2]), row.base_sha256) == (
            len(spans),
            sha256_hex(",".join(spans)),
        )
        assert set(spans) <= set(row.spans.split(","))


def test_chats_without_quotes_preserve_turn_order(spark, small_dir):
    messages = pd.read_parquet(f"{small_dir}/conversations.parquet")
    turns = messages.groupby("conv_id").turn.agg(sorted)
    assert collect_sorted_rows(
        jobs.build_threaded_chats(spark, small_dir), "conv_id", "turns"
    ) == list(turns.items())


def test_near_duplicate_groups(spark, small_dir, texts):
    expected = test_jaccard_join.brute_force_jaccard(texts, 4, 0.85)
    assert collect_sorted_rows(jobs.group_near_duplicates(spark, small_dir)) == expected


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = jobs.predict_languages(spark, medium_dir).where("held_out").toPandas()
    predictions = predictions.merge(pd.read_parquet(f"{medium_dir}/documents.parquet"))
    assert (predictions.lang_pred == predictions.lang).mean() > 0.98
