"""Single-pass operations over many survey item columns.

The columns are packed into one array. A separate expression per column would make Spark generate
a method too large for the JVM to JIT-compile, which runs several times slower.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.codebook import ANSWER_RANGE
from civicmart.operators.frames import create_single_row_df
from civicmart.runtime.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

_MOMENTS = ("respondents", "sum_a", "sum_b", "squares_a", "squares_b", "products")


def count_item_codes(
    survey_df: DataFrame, group_cols: Sequence[str], items: Sequence[str]
) -> DataFrame:
    """Count ``rows`` by group, ``item`` and ``code``, including null codes.

    Counts are partially aggregated by item index before the shuffle. Indices are mapped to item
    names afterwards.
    """
    item_names = F.split(F.lit(",".join(items)), ",")
    return (
        survey_df.select(*group_cols, _build_code_array(items))
        .select(*group_cols, F.posexplode("codes").alias("item", "code"))
        .groupBy(*group_cols, "item", "code")
        .agg(F.count("*").alias("rows"))
        .withColumn("item", F.get(item_names, F.col("item")))
    )


def compute_pair_moments(survey_df: DataFrame, items: Sequence[str]) -> DataFrame:
    """Compute exact sums for each pair ``item_a`` <= ``item_b``, over rows with both answers.

    The sums are ``respondents``, ``sum_a``, ``sum_b``, ``squares_a``, ``squares_b`` and
    ``products``. Each task derives them from four matrix products and emits one row per item pair,
    so the shuffle size doesn't grow with the number of respondents.
    """
    item_names = sorted(items)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((4, len(item_names), len(item_names)), np.int64)
        for batch in batches:
            answers = _to_answer_matrix(batch["codes"], len(item_names))
            mask = np.sign(answers)
            # Per-batch sums are integers far below 2**53, so doubles represent them exactly.
            factors = (
                (mask, mask),
                (answers, mask),
                (answers**2, mask),
                (answers, answers),
            )
            totals += np.stack([left.T @ right for left, right in factors]).astype(
                np.int64
            )
        counts, sums, squares, products = totals
        pair_indices = np.triu_indices(len(item_names))
        labels = [pa.array(item_names).take(indices) for indices in pair_indices]
        moments = [
            total[pair_indices]
            for total in (counts, sums, sums.T, squares, squares.T, products)
        ]
        yield pa.record_batch(
            [*labels, *moments], names=["item_a", "item_b", *_MOMENTS]
        )

    # A row with no answers leaves the sums unchanged but ensures every pair appears on empty input.
    placeholder_df = create_single_row_df(survey_df.sparkSession).select(
        F.array_repeat(F.lit(0), len(item_names))
    )
    schema = f"item_a string, item_b string, {', '.join(f'{name} bigint' for name in _MOMENTS)}"
    return (
        survey_df.select(_build_code_array(item_names))
        .union(placeholder_df)
        .mapInArrow(accumulate_moments, schema)
        .groupBy("item_a", "item_b")
        .agg(*(F.sum(name).alias(name) for name in _MOMENTS))
    )


def centred_weighted_sum(
    items: Sequence[str], means: Sequence[float], weights: Sequence[float]
) -> Column:
    """Return the weighted sum of mean-centred answers. Missing or invalid answers contribute 0."""

    @F.arrow_udf("double")
    def compute_weighted_sum(codes: pa.Array) -> pa.Array:
        answers = _to_answer_matrix(codes, len(items))
        return pa.array(((answers - means) * weights * np.sign(answers)).sum(axis=1))

    return compute_weighted_sum(_build_code_array(items)) if items else F.lit(0.0)


def _build_code_array(items: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(items)})").alias("codes")


def _to_answer_matrix(codes: pa.ListArray, num_items: int) -> np.ndarray:
    """Convert a batch of code arrays to a matrix, replacing null and out-of-range codes with 0."""
    matrix = codes.flatten().fill_null(0).to_numpy().reshape(-1, num_items)
    min_code, max_code = ANSWER_RANGE
    return np.where((matrix >= min_code) & (matrix <= max_code), matrix, 0.0)
