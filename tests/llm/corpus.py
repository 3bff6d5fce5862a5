"""Helpers for building small test corpora. All words and texts are synthetic."""

from collections.abc import Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ta ne ko ri su mo ha pe lu vi".split(),
    "bb": "sch ürg ach ein ölz ung kra pfe ich old".split(),
    "cc": "ба ле ду ми ро жа ки ну ст ов".split(),
    "dd": "ção ñe que dos illa ez gua ís mbr zo".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "a\0b\r\nc\x0bd\x85e\xa0f",
    "𝒳😀 é é 漢字 İß",
]


def generate_prose(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate sentences in which a few short words are common and most others are rare."""
    rng, syllables = Random(seed), SYLLABLES[lang]

    def sample_word() -> str:
        if rng.random() < 0.4:
            return syllables[min(int(rng.expovariate(0.5)), len(syllables) - 1)]
        return "".join(rng.choices(syllables, k=rng.randint(3, 5)))

    words = [sample_word() for _ in range(n_words)]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame. ``doc_id`` counts from 0 unless given in ``columns``."""
    types = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    data = {"doc_id": range(len(texts)), "text": texts, **columns}
    table = pa.table(
        {name: pa.array(values, types.get(name)) for name, values in data.items()}
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus others likely to collide with an operator's own columns."""
    extra_names = (*names, "key", "count", "row", "id", "a.b", "SCORE")
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in dict.fromkeys(extra_names))
    )


def collect_by_doc_id(df: DataFrame) -> list:
    """Collect the rows sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
