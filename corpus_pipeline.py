"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of input tables. All but
the last return only the columns of the ``documents`` table. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.llm import jaccard_join, jobs, language, packing, secret_ledger, toxicity
from civicmart.runtime.scratch import new_scratch_path
from civicmart.storage.table import Table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the language predicted by a model trained on the labelled documents.

    Drops documents whose text is null, has no letters or is ambiguous between two languages.
    """
    predicted_df = language.identify_languages(docs, language.fit_languages(docs))
    identified_df = predicted_df.filter(
        (F.col("lang_pred") != language.UNDETERMINED) & ~F.col("ambiguous")
    )
    return identified_df.withColumn("lang", F.col("lang_pred")).select(DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on ``labels``.

    Documents without letters are kept.
    """
    scored_df = toxicity.score_toxicity(
        docs, jobs.fit_toxicity_chain(spark, docs, sf_dir)
    )
    return scored_df.filter(~F.col("toxic")).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Duplicate
    rows are collapsed into one. Documents without words belong to no cluster and are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with ``[SECRET]`` and recompute ``n_chars`` for the redacted rows.

    No rows are dropped.
    """
    redacted_df = secret_ledger.redact_secrets(secret_ledger.scan_secrets(docs))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack_token_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize each document and return its token ids as segments of 2048-token sequences.

    Null text produces only the end-of-document token.
    """
    vocab_path = jobs.vocabulary_path(jobs.WORD_TOKENIZER)
    return packing.pack_documents(docs, vocab_path, end_id=jobs.END_OF_DOCUMENT)


STAGES = [
    ("language", filter_identified_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_token_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to Parquet for the next stage to read.

    Output goes to ``output_dir``, defaulting to the shared folder in ``spark.checkpoint.dir``.
    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    base_dir = output_dir or new_scratch_path(spark)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(spark, f"{base_dir}/{name}")
        if not stage_table.exists():
            stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs
