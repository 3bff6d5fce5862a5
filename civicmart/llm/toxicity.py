"""Toxicity scoring with a classifier chain.

Categories are predicted sequentially by linear models, each using the text features and the
probabilities of the preceding categories. Training uses out-of-fold probabilities, so later
classifiers learn how reliable those inputs are on unseen texts.

See Read et al., "Classifier chains for multi-label classification".
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm import arrays
from civicmart.llm.execution import (
    hash_sample,
    checkpoint_and_cleanup,
    sanitise_text,
    with_kernel_columns,
)
from civicmart.llm.logistic import SparseRows, best_f1_threshold, fit_logistic, sigmoid

# Each word's prefix is also counted as a stem, to catch inflections of a known insult.
_STEM_LETTERS = 4
# Uppercase, non-letter and repeated-word ratios, text length, and an intercept.
_STYLE_FEATURES = 5
# Minimum G statistic to select a term for a category; one term in 10,000 reaches it by chance.
_MIN_G_STATISTIC = 15.0
_L2_PENALTY = 0.05


class CategoryClassifier(NamedTuple):
    """One category's decision threshold and weights for terms, style and earlier categories."""

    category: str
    weights: np.ndarray
    cutoff: float


class ClassifierChain(NamedTuple):
    """The vocabulary of predictive words and stems, and the classifiers in chain order."""

    terms: pa.Array
    links: list[CategoryClassifier]


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_examples: int = 20_000,
    terms_per_category: int = 1000,
    folds: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain on ``categories`` (0/1 columns in ``labels``), in the given order.

    At most ``max_examples`` labelled documents are sampled by id hash and read in full. Term counts
    and feature selection run in Spark; only the selected features are collected to the driver.
    A null label excludes the example from that category's classifier, and conflicting labels
    resolve to 1. Texts are deduplicated. A category with no positive examples is never flagged.
    """
    targets = [
        F.max(F.col(name).cast("int")).alias(f"y{i}")
        for i, name in enumerate(categories)
    ]
    labels_by_id = labels.groupBy(F.col(id_column).alias("id")).agg(*targets)
    texts = docs.select(
        F.col(id_column).alias("id"), sanitise_text(text_column).alias("text")
    )
    matched_labels = checkpoint_and_cleanup(
        labels_by_id.join(texts.select("id").distinct(), "id")
    )
    sampled_labels = hash_sample(matched_labels, "id", max_examples)
    label_columns = labels_by_id.columns[1:]
    sample = texts.join(F.broadcast(sampled_labels), "id")
    sample = sample.groupBy("id", *label_columns).agg(F.max("text").alias("text"))
    sample = checkpoint_and_cleanup(
        sample.groupBy("text").agg(*(F.max(name).alias(name) for name in label_columns))
    )

    terms = _select_predictive_terms(sample, label_columns, terms_per_category)
    features, table = _collect_features(sample, terms)
    label_arrays = [table[name].to_numpy().astype(float) for name in label_columns]
    fold_ids = table["draw"].to_numpy() % folds
    classifiers = []
    for category, targets in zip(categories, label_arrays):
        classifier, out_of_fold = fit_category_classifier(
            category, features, len(terms), targets, fold_ids
        )
        features = features.beside(out_of_fold[:, np.newaxis])
        classifiers.append(classifier)
    return ClassifierChain(terms, classifiers)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``<name>`` flag column and a ``p_<name>`` probability column for each category.

    Texts are read in full, with no shuffle. A text that is null or has no letters gets probability
    0. Probabilities at or above the classifier's cutoff are flagged.
    """
    letter_mask = arrays.build_letter_mask()

    def kernel(texts: pa.Array) -> list[np.ndarray]:
        features, n_words = _extract_features(texts, chain.terms, letter_mask)
        columns = []
        for classifier in chain.links:
            probabilities = sigmoid(features.times(classifier.weights)) * (n_words > 0)
            features = features.beside(probabilities[:, np.newaxis])
            columns += [probabilities, probabilities >= classifier.cutoff]
        return columns

    schema = ", ".join(
        f"`p_{name}` double, `{name}` boolean" for name, *_ in chain.links
    )
    return with_kernel_columns(docs, sanitise_text(text_column), schema, kernel)


def fit_category_classifier(
    category: str,
    features: SparseRows,
    n_terms: int,
    targets: np.ndarray,
    fold_ids: np.ndarray,
) -> tuple[CategoryClassifier, np.ndarray]:
    """Fit one category's classifier, and return it with each example's out-of-fold probability."""
    is_labelled = ~np.isnan(targets)
    is_positive = targets == 1
    feature_presence = features._replace(
        values=np.ones_like(features.values)
    ).transposed()

    def fit(train_mask: np.ndarray) -> np.ndarray:
        # Terms more strongly associated with the positive class get weaker regularisation.
        rates = [
            (feature_presence.times(train_mask & class_mask) + 1)
            / (class_mask[train_mask].sum() + 2)
            for class_mask in (is_positive, ~is_positive)
        ]
        log_ratios = np.log(rates[0] / rates[1])
        log_ratios[n_terms:] = 5
        penalties = _L2_PENALTY * (5 / np.maximum(log_ratios, 0.1)) ** 4
        return fit_logistic(
            features.only(train_mask, log_ratios > 0),
            is_positive[train_mask],
            penalties,
        )

    out_of_fold = np.zeros(len(targets))
    for fold in np.unique(fold_ids):
        is_held_out = fold_ids == fold
        out_of_fold[is_held_out] = sigmoid(
            features.times(fit(is_labelled & ~is_held_out))
        )[is_held_out]
    cutoff = (
        best_f1_threshold(out_of_fold[is_labelled], is_positive[is_labelled])
        if is_positive.any()
        else np.inf
    )
    return CategoryClassifier(category, fit(is_labelled), cutoff), out_of_fold


def _select_predictive_terms(
    sample: DataFrame, label_columns: list[str], terms_per_category: int
) -> pa.Array:
    """Return the top terms per category by G statistic, as one sorted vocabulary.

    A term must be at least twice as frequent in positive examples as in negative ones.
    """
    letter_mask = arrays.build_letter_mask()

    def kernel(texts: pa.Array) -> list[pa.Array]:
        words = _extract_words(texts, letter_mask)
        encoded_terms = _extract_terms(words.distinct).dictionary_encode()
        term_ids = encoded_terms.indices.to_numpy().reshape(2, -1)[:, words.codes]
        pairs, _ = _count_pairs(np.tile(words.owners, 2), term_ids.ravel())
        offsets = np.searchsorted(pairs[0], np.arange(len(texts) + 1))
        return [arrays.to_list_array(encoded_terms.dictionary.take(pairs[1]), offsets)]

    count_exprs = [
        F.count_if(F.col(name) == label).alias(f"{name}_{label}")
        for name in label_columns
        for label in (0, 1)
    ]
    totals = sample.agg(*count_exprs).first()
    with_terms = with_kernel_columns(
        sample, F.col("text"), "terms array<string>", kernel
    )
    postings = with_terms.select(F.explode("terms").alias("term"), *label_columns)
    term_counts = checkpoint_and_cleanup(postings.groupBy("term").agg(*count_exprs))

    selected_terms: set[str] = set()
    for name in label_columns:
        if all(class_sizes := [totals[f"{name}_{label}"] for label in (0, 1)]):
            n_negative = F.col(f"{name}_0")
            n_positive = F.col(f"{name}_1")
            g_statistic = _g_statistic([n_negative, n_positive], class_sizes)
            meets_min_ratio = (
                n_positive / class_sizes[1] >= 2 * n_negative / class_sizes[0]
            )
            candidates = term_counts.filter(
                meets_min_ratio & (g_statistic >= _MIN_G_STATISTIC)
            )
            selected_terms |= {
                row.term
                for row in candidates.sort(g_statistic.desc(), "term").take(
                    terms_per_category
                )
            }
    return pa.array(sorted(selected_terms), pa.string())


def _g_statistic(term_counts: list[Column], class_sizes: list[int]) -> Column:
    """Compute the G statistic for the null hypothesis that a term is equally common per class."""

    def log_likelihood(count: Column, size: int) -> Column:
        return sum(
            F.coalesce(n * F.log(n / size), F.lit(0.0)) for n in (count, size - count)
        )

    unpooled_log_likelihood = sum(map(log_likelihood, term_counts, class_sizes))
    return 2 * (
        unpooled_log_likelihood - log_likelihood(sum(term_counts), sum(class_sizes))
    )


def _collect_features(
    sample: DataFrame, terms: pa.Array
) -> tuple[SparseRows, pa.Table]:
    """Collect the sample's feature matrix and label table, both sorted by text hash (``draw``)."""
    letter_mask = arrays.build_letter_mask()

    def kernel(texts: pa.Array) -> list[pa.Array]:
        features = _extract_features(texts, terms, letter_mask)[0]
        order = np.argsort(features.rows, kind="stable")
        offsets = np.searchsorted(features.rows[order], np.arange(len(texts) + 1))
        return [
            arrays.to_list_array(array[order], offsets)
            for array in (features.columns, features.values)
        ]

    with_features = with_kernel_columns(
        sample, F.col("text"), "at array<long>, value array<double>", kernel
    )
    table = (
        with_features.withColumn("draw", F.xxhash64("text"))
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    columns, values = (table[name].combine_chunks() for name in ("at", "value"))
    coo_arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
    shape = len(table), len(terms) + _STYLE_FEATURES
    return SparseRows(*(array.to_numpy() for array in coo_arrays), shape), table


def _extract_features(
    texts: pa.Array, terms: pa.Array, letter_mask: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return each text's features (sublinear term frequencies, then style) and its word count."""
    words = _extract_words(texts, letter_mask)
    term_ids = (
        pc.index_in(_extract_terms(words.distinct), terms).fill_null(-1).to_numpy()
    )
    term_ids = term_ids.reshape(2, -1)[:, words.codes].ravel()
    pairs, counts = _count_pairs(
        np.tile(words.owners, 2)[term_ids >= 0], term_ids[term_ids >= 0]
    )

    data, offsets = arrays.flatten_bytes(texts)
    n_uppercase = np.diff(
        np.searchsorted(np.flatnonzero(data - np.uint8(ord("A")) < 26), offsets)
    )
    word_lengths = pc.binary_length(words.distinct).to_numpy()[words.codes]
    n_letter_bytes = np.bincount(words.owners, word_lengths, len(texts))
    n_words = np.bincount(words.owners, minlength=len(texts))
    is_repeat = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    style_features = [
        n_uppercase / np.maximum(n_letter_bytes, 1),
        1 - n_letter_bytes / np.maximum(np.diff(offsets), 1),
        np.bincount(words.owners[1:][is_repeat], minlength=len(texts))
        / np.maximum(n_words, 1),
        np.log1p(n_words) / 10,
        np.ones(len(texts)),
    ]
    term_features = SparseRows(*pairs, 1 + np.log(counts), (len(texts), len(terms)))
    return term_features.beside(np.column_stack(style_features)), n_words


def _extract_words(texts: pa.Array, letter_mask: np.ndarray) -> arrays.Words:
    """Split texts into words, defined as runs of consecutive letters."""
    data, offsets = arrays.flatten_bytes(texts)
    char_indices = np.cumsum(arrays.is_utf8_start_byte(data), dtype=np.int32) - 1
    is_letter_byte = letter_mask.take(arrays.to_code_points(texts)[0]).take(
        char_indices
    )
    cleaned = np.where(is_letter_byte, data, np.uint8(ord(" ")))
    return arrays.split_words(
        arrays.to_binary_array(cleaned, offsets).cast(pa.string())
    )


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return the lowercased words followed by their stems, which are suffixed with ``*``."""
    lowercased = pc.utf8_lower(words)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(lowercased, 0, _STEM_LETTERS), "*", ""
    )
    return pa.concat_arrays([lowercased, stems])


def _count_pairs(
    text_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return the sorted, distinct (text id, term id) pairs as two arrays, and their counts."""
    pairs, counts = np.unique(text_ids << 32 | term_ids, return_counts=True)
    return np.divmod(pairs, 1 << 32), counts
