"""Language identification using error-correcting output codes.

Each language is assigned a binary codeword. For each bit, a naive Bayes classifier over hashed
character n-grams separates the positive languages from the negative ones. A text is assigned the
language whose codeword best fits its margins. Decoding is loss-weighted (Escalera, Pujol and
Radeva, "On the decoding process in ternary error-correcting output codes"): for each language, a
bit is weighted by its classifier's training accuracy on that language.
"""

from collections.abc import Iterator
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.arrays import (
    bounded_slices,
    to_code_points,
    all_unicode_characters,
    build_letter_mask,
    to_list_array,
)
from civicmart.llm.execution import (
    SLICE_BYTES,
    map_batches,
    checkpoint_and_cleanup,
    sanitise_text,
    with_kernel_columns,
)

UNDETERMINED = "und"

# An odd multiplier for each n-gram length from 1 to 4, and the base of the polynomial hash.
_NGRAM_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)
_HASH_BASE = np.uint32(0x01000193)
_BLOCK_CHARACTERS = 1 << 15
# Up to this many languages, use an exhaustive code with one bit per binary split.
_MAX_EXHAUSTIVE_LANGUAGES = 6
# Shrink margins toward zero as if each text had this many extra uninformative letters.
_NEUTRAL_LETTERS = 10


class LanguageModel(NamedTuple):
    """Codewords of 1 and -1 with a weight for each entry, and each bit's linear classifier."""

    languages: list[str]
    codewords: np.ndarray
    loss_weights: np.ndarray
    gram_weights: np.ndarray
    intercepts: np.ndarray


def fit_languages(
    docs: DataFrame,
    *,
    examples_per_language: int = 5000,
    bucket_bits: int = 17,
    max_languages: int = 256,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a sample of up to roughly ``examples_per_language`` full texts per language.

    Texts are sampled by hash and deduplicated. Rows with a null language or no letters are ignored.
    Exceeding ``max_languages`` raises ValueError, because the model is sent to every task. N-grams
    are counted in Spark, and only their totals by language and bucket are collected.
    """
    labelled = docs.select(
        F.col(lang_column).alias("lang"), sanitise_text(text_column).alias("text")
    )
    doc_counts = checkpoint_and_cleanup(
        labelled.select("lang").dropna().groupBy("lang").count()
    )
    if doc_counts.count() > max_languages:
        raise ValueError(f"'{lang_column}' names more than {max_languages} languages.")
    is_sampled = F.pmod(F.xxhash64("text"), "count") < examples_per_language
    sample = labelled.join(F.broadcast(doc_counts), "lang").where(
        is_sampled & F.col("text").rlike(r"\p{L}")
    )
    sample = checkpoint_and_cleanup(sample.select("lang", "text").distinct())

    languages, counts = _count_ngrams(sample, bucket_bits)
    codewords = choose_codewords(len(languages))
    classifiers = _log_odds(counts, codewords), np.zeros(codewords.shape[1])
    model = LanguageModel(languages, codewords, np.ones_like(codewords), *classifiers)
    return _calibrate(model, sample) if len(languages) > 1 else model


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_loss_gap: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``, without a shuffle.

    A text is ambiguous if the gap between its two lowest losses, relative to the second lowest, is
    below ``min_loss_gap``. Exact ties are broken alphabetically. Null texts and texts without
    letters are labelled ``und``, with score 0 and not ambiguous, as is every text if the model has
    no languages. Each text is scored independently, in blocks and without truncation.
    """
    case_fold_table = _build_case_fold_table()

    def kernel(texts: pa.Array) -> tuple[np.ndarray, ...]:
        if not model.languages:
            return tuple(
                np.full(len(texts), value) for value in (UNDETERMINED, 0.0, False)
            )
        margins, n_letters = _compute_margins(texts, model, case_fold_table)
        losses = codeword_losses(
            margins * (n_letters / (n_letters + _NEUTRAL_LETTERS))[:, None], model
        )
        loss_ratios = losses.min(axis=1, keepdims=True) / losses
        has_letters = n_letters > 0
        return (
            np.where(
                has_letters,
                np.array(model.languages)[losses.argmin(axis=1)],
                UNDETERMINED,
            ),
            has_letters / (loss_ratios**4).sum(axis=1),
            has_letters & ((loss_ratios > 1 - min_loss_gap).sum(axis=1) > 1),
        )

    schema = "lang_pred string, score double, ambiguous boolean"
    return with_kernel_columns(docs, sanitise_text(text_column), schema, kernel)


def choose_codewords(n_languages: int) -> np.ndarray:
    """Return a codeword of 1 and -1 for each language.

    Uses an exhaustive code for a few languages, otherwise the best separated of many random codes.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        partitions = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 1.0 - 2 * (partitions >> np.arange(n_languages)[:, np.newaxis] & 1)
    n_bits = ceil(10 * log2(n_languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], (n_languages, 1)), n_bits)
    rng = np.random.default_rng(0)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def codeword_losses(margins: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Compute the weighted exponential loss of each row of margins against each codeword."""
    margins = np.clip(margins, -2, 2)
    positive_weights, negative_weights = (
        model.loss_weights * (model.codewords == bit) for bit in (1, -1)
    )
    return np.exp(-margins) @ positive_weights.T + np.exp(margins) @ negative_weights.T


def _count_ngrams(sample: DataFrame, bucket_bits: int) -> tuple[list[str], np.ndarray]:
    """Return the languages in alphabetical order and their n-gram counts per hash bucket."""
    case_fold_table = _build_case_fold_table()

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                counts = np.zeros(1 << bucket_bits, np.int64)
                for chunk in bounded_slices(
                    pc.binary_length(texts).to_numpy(), SLICE_BYTES
                ):
                    for _, buckets in _iter_ngram_blocks(
                        _encode_letters(texts[chunk], case_fold_table)[0], bucket_bits
                    ):
                        counts += np.bincount(buckets.ravel(), minlength=len(counts))
                nonzero_buckets = np.flatnonzero(counts)
                yield pa.repeat(lang, len(nonzero_buckets)), nonzero_buckets, counts[
                    nonzero_buckets
                ]

    grouped = map_batches(sample, "lang string, bucket int, n long", kernel).groupBy(
        "lang", "bucket"
    )
    langs, buckets, totals = grouped.sum("n").toArrow().columns
    languages = sorted(langs.unique().to_pylist())
    counts = np.zeros((len(languages), 1 << bucket_bits), np.float32)
    rows = pc.index_in(langs, pa.array(languages, pa.string()))
    counts[rows.to_numpy(), buckets.to_numpy()] = totals.to_numpy()
    return languages, counts


def _log_odds(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute log odds per bucket and bit, weighting languages equally regardless of text volume."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothing = 0.5 / counts.sum(axis=1).max(initial=1)
    positive_probs, negative_probs = (
        frequencies.T @ mask / mask.sum(axis=0)
        for mask in (codewords > 0, codewords < 0)
    )
    weights = np.log(
        (positive_probs + smoothing) / (negative_probs + smoothing)
    ).astype(np.float32)
    weights[0] = 0
    return weights


def _calibrate(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Calibrate each bit's margins and weight the bits by their accuracy.

    The languages nearest the decision boundary on each side get median margins of 1 and -1.
    """
    case_fold_table = _build_case_fold_table()

    def kernel(texts: pa.Array) -> list[pa.Array]:
        margins = _compute_margins(texts, model, case_fold_table)[0]
        return [
            to_list_array(margins.ravel(), np.arange(len(texts) + 1) * margins.shape[1])
        ]

    scored = with_kernel_columns(sample, F.col("text"), "margins array<double>", kernel)
    scored = scored.select("lang", "margins").toArrow().to_pandas()
    margins_by_language = [
        np.stack(scored["margins"][scored["lang"] == lang]) for lang in model.languages
    ]
    medians = np.array([np.median(margins, axis=0) for margins in margins_by_language])
    upper = np.where(model.codewords > 0, medians, np.inf).min(axis=0)
    lower = np.where(model.codewords < 0, medians, -np.inf).max(axis=0)
    midpoint = (upper + lower) / 2
    scale = 2 / np.maximum(upper - lower, 1e-3)

    is_correct = [
        (margins - midpoint) * codeword > 0
        for margins, codeword in zip(margins_by_language, model.codewords)
    ]
    accuracy = np.array(
        [(hits.sum(axis=0) + 1) / (len(hits) + 2) for hits in is_correct]
    )
    return model._replace(
        loss_weights=accuracy / accuracy.sum(axis=1, keepdims=True),
        gram_weights=(model.gram_weights * scale).astype(np.float32),
        intercepts=-midpoint * scale,
    )


def _compute_margins(
    texts: pa.Array, model: LanguageModel, case_fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-bit margins, normalised by letter count, and its letter count."""
    letters, offsets = _encode_letters(texts, case_fold_table)
    sums = np.zeros((len(texts), len(model.intercepts)))
    for start, buckets in _iter_ngram_blocks(
        letters, len(model.gram_weights).bit_length() - 1
    ):
        first_text = offsets.searchsorted(start, "right") - 1
        text_slice = slice(first_text, offsets.searchsorted(start + buckets.shape[1]))
        weights = model.gram_weights.take(buckets, axis=0).sum(axis=0)
        text_starts = np.maximum(offsets[text_slice] - start, 0)
        sums[text_slice] += np.add.reduceat(weights, text_starts, dtype=float)
    n_letters = np.add.reduceat(letters > 0, offsets[:-1], dtype=np.int64)
    return sums / np.maximum(n_letters, 1)[:, np.newaxis] + model.intercepts, n_letters


def _encode_letters(
    texts: pa.Array, case_fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points, with zero for non-letters, and the text offsets.

    Texts are zero-padded so that no n-gram spans two texts.
    """
    padding, separator = (
        pa.scalar(text, texts.type)
        for text in (" " * (len(_NGRAM_HASH_MULTIPLIERS) - 1), "")
    )
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(padding, texts, padding, separator)
    )
    return case_fold_table.take(code_points), offsets


def _iter_ngram_blocks(
    letters: np.ndarray, bucket_bits: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's start offset and the hash buckets of n-grams ending in it, by length.

    N-grams without letters hash to bucket 0.
    """
    max_lag = len(_NGRAM_HASH_MULTIPLIERS) - 1
    for start in range(max_lag, len(letters), _BLOCK_CHARACTERS):
        stop = min(start + _BLOCK_CHARACTERS, len(letters))
        hashes = np.empty((len(_NGRAM_HASH_MULTIPLIERS), stop - start), np.uint32)
        hashes[0] = letters[start:stop]
        for lag in range(1, len(hashes)):
            hashes[lag] = (
                hashes[lag - 1] * _HASH_BASE + letters[start - lag : stop - lag]
            )
        yield start, hashes * _NGRAM_HASH_MULTIPLIERS[:, np.newaxis] >> 32 - bucket_bits


def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or zero for non-letters."""
    return (
        to_code_points(pc.utf8_lower(all_unicode_characters()))[0] * build_letter_mask()
    )
