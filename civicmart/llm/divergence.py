"""Document quality rules based on divergence from per-language reference distributions.

Prose has a stable distribution of character classes and of its language's most common words.
Menus, all-caps text, symbol noise and keyword lists don't. The difference is measured as the
base-2 Jensen-Shannon distance between histograms, which ranges from 0 to 1.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.arrays import (
    Words,
    as_numpy,
    bounded_slices,
    to_code_points,
    all_unicode_characters,
    segment_histograms,
    offsets_to_segment_ids,
    split_words,
)
from civicmart.llm.execution import (
    SLICE_BYTES,
    map_batches,
    checkpoint_and_cleanup,
    sanitise_text,
    with_kernel_columns,
)
from civicmart.llm.text_counts import COUNT_COLUMNS, text_counts

# Character classes in addition to the four base classes: letters, uppercase, digits and other.
_EXPLICIT_CHAR_CLASSES = (
    " \t\xa0",
    "\n\v\f\r",
    ".,;:'\"()-–—‘’“”«»、。，",
    "!?¡¿",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_CHAR_CLASSES = 4 + len(_EXPLICIT_CHAR_CLASSES)
# Common words are binned by rank: 1, 2-3, 4-7 and so on. Bin 0 has all other words.
_WORD_BINS = 8
# Values of the ``tally`` column after the character classes: total and per-word counts.
_ALL_WORDS = _NUM_CHAR_CLASSES
_ONE_WORD = _NUM_CHAR_CLASSES + 1


class LanguageReference(NamedTuple):
    """A language's reference distributions over character classes and common-word rank bins."""

    lang: str
    class_shares: np.ndarray
    common_words: pa.Array
    word_shares: np.ndarray


class QualityThresholds(NamedTuple):
    """Thresholds for rejecting a document.

    Histograms of short texts are subject to sampling noise, so below ``guard_chars`` or
    ``guard_words`` the corresponding distance check is skipped. For longer texts, the threshold
    allows for ``noise_margin`` times the expected divergence of a random sample of that length.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.25
    max_word_distance: float = 0.25
    guard_chars: int = 200
    guard_words: int = 40
    noise_margin: float = 3.0


def fit_references(
    docs: DataFrame,
    *,
    common_share: float = 0.002,
    min_words: int = 2000,
    max_languages: int = 500,
    text_column: str = "text",
    lang_column: str = "lang",
) -> list[LanguageReference]:
    """Fit a reference per language from exact counts over all documents with a language label.

    A word is common if it makes up at least ``common_share`` of its language's words, so there are
    at most ``1 / common_share``. Languages with fewer than ``min_words`` words are skipped. Raises
    ``ValueError`` if more than ``max_languages`` remain, since references are sent to every task.
    """
    char_classes = _build_char_class_table()
    texts = docs.select(
        F.col(lang_column).alias("lang"), sanitise_text(text_column).alias("text")
    )
    schema = "lang string, tally int, word string, n long"
    partial_counts = map_batches(
        texts.dropna(), schema, lambda batches: _count_partition(batches, char_classes)
    )
    counts = checkpoint_and_cleanup(
        partial_counts.groupBy("lang", "tally", "word").agg(F.sum("n").alias("n"))
    )

    totals = counts.filter(
        (F.col("tally") == _ALL_WORDS) & (F.col("n") >= max(min_words, 1))
    )
    totals = checkpoint_and_cleanup(totals.select("lang", F.col("n").alias("total")))
    if totals.count() > max_languages:
        raise ValueError(f"'{lang_column}' names more than {max_languages} languages.")
    is_common = (F.col("word") != "") & (F.col("n") >= common_share * F.col("total"))
    reference_counts = counts.join(F.broadcast(totals), "lang").filter(
        (F.col("tally") != _ONE_WORD) | is_common
    )
    rows = sorted(reference_counts.collect(), key=lambda row: (-row.n, row.word))
    languages = sorted({row.lang for row in rows})
    return [
        _build_reference(lang, [row for row in rows if row.lang == lang])
        for lang in languages
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add counts, distances and quality flags computed over each full text, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, and ``n_repeat_words``, the
      number of words in repeated 5-grams;
    - ``nearest_lang``, with the ``char_distance`` and ``word_distance`` from its reference. Each
      text is compared to its closest language, so a wrong or null label has no effect. Ties go to
      the first reference. All three are null if there are no words or no references;
    - ``diverges``: either distance exceeds its threshold;
    - ``base_failed``: too few words (including null and empty texts) or too many repeated words;
    - ``kept``: neither ``diverges`` nor ``base_failed`` is true.
    """
    char_classes = _build_char_class_table()

    def kernel(texts: pa.Array) -> list:
        words = split_words(texts)
        class_counts = _class_histograms(texts, char_classes)
        return [
            *text_counts(texts, words),
            *_compare_to_references(class_counts, words, references, thresholds),
        ]

    schema = "nearest_lang string, char_distance double, word_distance double, diverges boolean"
    metrics_df = with_kernel_columns(
        docs, sanitise_text(text_column), f"{COUNT_COLUMNS}, {schema}", kernel
    )
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    base_failed = (F.col("n_words") < thresholds.min_words) | is_repetitive
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~F.col("diverges")}
    )


def jensen_shannon(counts: np.ndarray, reference_probs: np.ndarray) -> np.ndarray:
    """Compute the Jensen-Shannon distance of each row of counts from a reference distribution."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((probs + reference_probs) / 2)
        - (_entropy(probs) + _entropy(reference_probs)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _compare_to_references(
    class_counts: np.ndarray,
    words: Words,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds,
) -> list:
    """Return each text's nearest language, character and word distances, and divergence flag."""
    n_texts = len(class_counts)
    normalised_words = _normalise_words(words.distinct)
    nearest_lang = np.full(n_texts, None)
    min_distances = np.full((2, n_texts), np.inf)
    for reference in references:
        ranks = (
            pc.index_in(normalised_words, reference.common_words)
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        rank_counts = segment_histograms(
            words.owners, _rank_bins(ranks)[words.codes], n_texts, _WORD_BINS
        )
        pairs = (class_counts, reference.class_shares), (
            rank_counts,
            reference.word_shares,
        )
        distances = np.array([jensen_shannon(*pair) for pair in pairs])
        is_closer = np.hypot(*distances) < np.hypot(*min_distances)
        nearest_lang[is_closer], min_distances[:, is_closer] = (
            reference.lang,
            distances[:, is_closer],
        )

    def exceeds_threshold(
        distance: np.ndarray, threshold: float, length: np.ndarray, n_bins: int
    ) -> np.ndarray:
        sampling_noise = (n_bins - 1) / (8 * np.log(2) * np.maximum(length, 1))
        return distance**2 > threshold**2 + thresholds.noise_margin * sampling_noise

    n_chars = class_counts.sum(axis=1)
    n_words = np.bincount(words.owners, minlength=n_texts)
    chars_diverge = exceeds_threshold(
        min_distances[0], thresholds.max_char_distance, n_chars, _NUM_CHAR_CLASSES
    )
    words_diverge = exceeds_threshold(
        min_distances[1], thresholds.max_word_distance, n_words, _WORD_BINS
    )
    diverges = chars_diverge & (n_chars >= thresholds.guard_chars)
    diverges |= words_diverge & (n_words >= thresholds.guard_words)
    is_unscored = (n_words == 0) | np.isinf(min_distances[0])
    metrics = (
        pa.array(values, mask=is_unscored) for values in (nearest_lang, *min_distances)
    )
    return [*metrics, diverges & ~is_unscored]


def _count_partition(
    batches: Iterator[pa.RecordBatch], char_classes: np.ndarray
) -> Iterator[list]:
    """Pre-aggregate a partition's counts, flushing once the buffer exceeds a few dozen MB."""
    buffered: list[pa.Table] = []
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for text_slice in bounded_slices(
                pc.binary_length(texts).to_numpy(), 2 * SLICE_BYTES
            ):
                buffered.append(
                    _count_language_features(lang, texts[text_slice], char_classes)
                )
        if sum(table.nbytes for table in buffered) > 32 * SLICE_BYTES:
            yield from _merge_counts(buffered)
            buffered = []
    if buffered:
        yield from _merge_counts(buffered)


def _count_language_features(
    lang: pa.Scalar, texts: pa.Array, char_classes: np.ndarray
) -> pa.Table:
    words = split_words(texts)
    word_counts = np.bincount(words.codes, minlength=len(words.distinct))
    counts = np.concatenate(
        [
            _class_histograms(texts, char_classes).sum(axis=0),
            [len(words.codes)],
            word_counts,
        ]
    )
    word_keys = pa.concat_arrays(
        [pa.repeat("", _ONE_WORD), _normalise_words(words.distinct).cast(pa.string())]
    )
    count_types = np.minimum(np.arange(len(counts), dtype=np.int32), _ONE_WORD)
    return pa.table(
        {
            "lang": pa.repeat(lang, len(counts)),
            "tally": count_types,
            "word": word_keys,
            "n": counts,
        }
    )


def _merge_counts(tables: list[pa.Table]) -> Iterator[list]:
    keys = ["lang", "tally", "word"]
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return (
        batch.columns for batch in sums.select([*keys, "n_sum"]).to_batches(1 << 16)
    )


def _build_reference(lang: str, rows: list) -> LanguageReference:
    """Build a language's reference from its rows, which must be sorted by descending count."""
    counts_by_type = {row.tally: row.n for row in rows}
    class_counts = np.array(
        [counts_by_type[class_id] for class_id in range(_NUM_CHAR_CLASSES)]
    )
    word_rows = [row for row in rows if row.tally == _ONE_WORD]
    bins = _rank_bins(np.arange(1, len(word_rows) + 1))
    rank_counts = np.bincount(bins, [row.n for row in word_rows], _WORD_BINS)
    rank_counts[0] = counts_by_type[_ALL_WORDS] - rank_counts.sum()
    common_words = pa.array([row.word for row in word_rows], pa.string())
    return LanguageReference(
        lang,
        class_counts / class_counts.sum(),
        common_words,
        rank_counts / rank_counts.sum(),
    )


def _rank_bins(ranks: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(ranks)[1], _WORD_BINS - 1)


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim(words, string.punctuation))


def _class_histograms(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    code_points, offsets = to_code_points(texts)
    return segment_histograms(
        offsets_to_segment_ids(offsets),
        char_classes.take(code_points),
        len(texts),
        _NUM_CHAR_CLASSES,
    )


def _build_char_class_table() -> np.ndarray:
    characters = all_unicode_characters()
    predicates = (pc.utf8_is_alpha, pc.utf8_is_upper, pc.utf8_is_numeric)
    selectors = [as_numpy(predicate(characters)) for predicate in predicates]
    selectors += [list(map(ord, class_chars)) for class_chars in _EXPLICIT_CHAR_CLASSES]
    char_classes = np.zeros(len(characters), np.uint8)
    for class_id, selector in enumerate(selectors, 1):
        char_classes[selector] = class_id
    return char_classes
