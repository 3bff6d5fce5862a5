"""Tests for each corpus pipeline stage. The toxic word and the secret are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from civicmart.storage.table import Table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_documents, generate_prose, with_conflicting_columns

TOXIC_DOC_IDS = range(0, 60, 4)
NO_LETTERS = [60, 61, 62]
NEAR_COPY = 63
WITH_SECRET = 64
UNLABELLED_TOXIC = 65
LONG = 66


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    langs = ["aa", "bb", "cc"] * 20
    texts = [
        generate_prose(doc_id, 150, lang) + " Grobnik!" * 2 * (doc_id in TOXIC_DOC_IDS)
        for doc_id, lang in enumerate(langs)
    ]
    texts += [
        None,
        "",
        "12 34",
        texts[1] + " ein",
        f"{generate_prose(64, 50)} token=made-up-value",
    ]
    texts += [f"grobnik {generate_prose(65, 90)} grobnik", generate_prose(66, 50_000)]
    docs_df = make_documents(spark, texts, lang=[*langs, "aa", *[None] * 6])
    docs_df = docs_df.withColumns(
        {"source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    docs_df.union(docs_df.filter("doc_id = 2")).coalesce(2).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = spark.range(60).selectExpr(
        "id AS doc_id", "1 AS quality", "int(id % 4 = 0) AS toxic"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return corpus_dir


def test_each_stage_consumes_previous_stage_output(
    spark, data_dir, warehouse_dir, monkeypatch
):
    packed_df = corpus_pipeline.run(spark, data_dir, warehouse_dir)
    stage_outputs = {
        name: Table(spark, f"{warehouse_dir}/{name}").read()
        for name, _ in corpus_pipeline.STAGES
    }

    def get_doc_ids(stage_name):
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(stage_outputs[stage_name], "doc_id")
        ]

    assert get_doc_ids("language") == sorted(
        [2, *(doc_id for doc_id in range(67) if doc_id not in NO_LETTERS)]
    )
    assert get_doc_ids("toxicity") == [
        doc_id
        for doc_id in get_doc_ids("language")
        if doc_id not in (*TOXIC_DOC_IDS, UNLABELLED_TOXIC)
    ]
    assert (
        get_doc_ids("near_duplicates")
        == get_doc_ids("secrets")
        == sorted(set(get_doc_ids("toxicity")) - {NEAR_COPY})
    )
    assert sorted(set(get_doc_ids("packing"))) == get_doc_ids("secrets")
    assert get_doc_ids("packing").count(LONG) > 25
    assert (
        stage_outputs["secrets"].dtypes
        == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    )
    redacted_text = f"{generate_prose(64, 50)} [SECRET]"
    assert (
        WITH_SECRET,
        redacted_text,
        "aa",
        None,
        len(redacted_text),
    ) in collect_sorted_rows(stage_outputs["secrets"])

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in stage_outputs]
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, warehouse_dir)
    ) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language", 3),
        ("toxicity", 5),
        ("near_duplicates", 4),
        ("secrets", 5),
        ("packing", 5),
    ],
)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, data_dir, name, n_rows
):
    rows = [(None,) * 5, (1, "", "aa", "s", 0), (None, "Ta ne.", None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs_df = spark.createDataFrame(rows + [(2, "Ko ri su.", "aa", "s", 9)] * 2, schema)
    docs_df = with_conflicting_columns(docs_df, "toxic", "ambiguous", "secrets", "ids")
    stage = dict(corpus_pipeline.STAGES)[name]

    result_df = stage(spark, docs_df, data_dir)
    assert len(result_df.collect()) == n_rows
    assert name == "packing" or result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []
