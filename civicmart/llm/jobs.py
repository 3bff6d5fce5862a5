"""Jobs that apply each operator to a full table in ``data_dir`` with production settings.

Jobs return reports, with counts and digests in place of the operators' texts and tokens.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.errors import ConfigurationError
from civicmart.llm import (
    byte_bpe,
    divergence,
    jaccard_join,
    language,
    packing,
    pii,
    pivot_search,
    quote_threads,
    secret_ledger,
    toxicity,
)
from civicmart.llm.pii_examples import generate_synthetic_examples

# Vocabulary file names, and the end-of-document token id used for packing.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 1

_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the file or directory ``<name>.parquet``."""
    return spark.read.schema(_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language references fitted on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = divergence.evaluate_quality(docs, divergence.fit_references(docs))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    divergence_columns = ("nearest_lang", "char_distance", "word_distance")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", *divergence_columns
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector.

    Vector components are quantised to integer steps of 1/64.
    """

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(64 * value))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", F.transform("embedding", quantise))
    index = pivot_search.build_index(vectors)
    hits = pivot_search.search(index, vectors.filter(F.col("vec_id") % 20 == 0), k=20)
    return hits.withColumn("score", F.col("score").try_cast("long"))


def pack_corpus(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and report each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.pack_documents(docs, path, end_id=END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def run_token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of the ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(vocabulary_path(BYTE_RANKS, tokenizer_dir))
    encoded = byte_bpe.encode(
        read_table(spark, data_dir, "documents"), ranks, and_decode=True
    )
    serialised_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialised_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``junk`` and ``toxic`` flags and their probabilities for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, fit_toxicity_chain(spark, docs, data_dir))
    return scored.select("doc_id", "toxic", "p_toxic", "junk", "p_junk")


def fit_toxicity_chain(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the ``labels`` table, predicting ``junk`` and then ``toxic``."""
    labels = read_table(spark, data_dir, "labels").withColumn(
        "junk", 1 - F.col("quality")
    )
    return toxicity.fit_chain(docs, labels, ["junk", "toxic"])


def detect_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans with a model trained on synthetic values inserted among corpus words."""
    docs = read_table(spark, data_dir, "documents")
    detected = pii.find_personal_data(
        docs, pii.fit_span_model(generate_synthetic_examples(docs))
    )
    certain_spans = F.filter("personal_data", lambda span: span["certain"])
    return _build_span_report(
        detected, pii.KINDS, certain_spans, F.col("personal_data")
    )


def build_threaded_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a chat in reply order, with quoted text removed."""
    messages = read_table(spark, data_dir, "conversations")
    return quote_threads.format_chats(quote_threads.link_replies(messages))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.similarity_groups(docs, shingle_words=4, threshold=0.85)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% ``held_out`` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predicted = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predicted.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def scan_document_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan every document for secrets. With a ``ledger_dir``, later runs are incremental."""
    scanned = secret_ledger.scan_secrets(
        read_table(spark, data_dir, "documents"), ledger_dir
    )
    kinds = [rule.kind for rule in secret_ledger.GENERIC_RULES]
    generic_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return _build_span_report(scanned, kinds, generic_spans, F.col("secrets"))


def _build_span_report(
    docs: DataFrame, kinds: Sequence[str], base_spans: Column, all_spans: Column
) -> DataFrame:
    """Report counts by kind and a digest of the base spans, and all spans as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialise_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    digest = F.sha2(serialise_spans(base_spans), 256).alias("base_sha256")
    return docs.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        serialise_spans(all_spans).alias("spans"),
    )
