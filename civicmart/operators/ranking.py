"""Exact running totals and ranks over groups of any size.

A window sorts each group in a single task, which doesn't scale to a country-sized group. Instead,
rows are range-partitioned into buckets of similar size, windows run within each bucket, and only
one row of totals per bucket is exchanged between them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.operators.joins import join_lookup
from civicmart.runtime.scratch import checkpoint

RANGE_BUCKET = "_slice"


def with_range_buckets(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``RANGE_BUCKET``, an ID that increases with sort order and splits large groups evenly.

    Range boundaries are sampled, so the result is checkpointed to ensure that every consumer sees
    the same buckets.
    """
    partitioned_df = df.repartitionByRange(*key_cols, order_col)
    return checkpoint(partitioned_df.withColumn(RANGE_BUCKET, F.spark_partition_id()))


def with_running_totals(
    df: DataFrame, key_cols: Sequence[str], order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_below`` (sum over the group's preceding rows) and ``<weight>_total``.

    Rows must be unique on ``key_cols`` and ``order_col``. Aggregating ties first guarantees this
    and also reduces a hot value to a single row.
    """
    bucketed_df = with_range_buckets(df, key_cols, order_col)

    def sum_preceding(
        name: str, partition_cols: Sequence[str], sort_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_col)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(name).over(preceding_window), F.lit(0))

    bucket_sums_df = bucketed_df.groupBy(*key_cols, RANGE_BUCKET).agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    offsets_df = bucket_sums_df.select(
        *key_cols,
        RANGE_BUCKET,
        *(
            sum_preceding(name, key_cols, RANGE_BUCKET).alias(f"{name}_offset")
            for name in weight_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy(*key_cols)).alias(f"{name}_total")
            for name in weight_cols
        ),
    )
    local_totals_df = bucketed_df.withColumns(
        {
            f"{name}_inside": sum_preceding(name, [*key_cols, RANGE_BUCKET], order_col)
            for name in weight_cols
        }
    )
    running_totals = {
        f"{name}_below": F.col(f"{name}_offset") + F.col(f"{name}_inside")
        for name in weight_cols
    }
    return (
        join_lookup(
            local_totals_df,
            offsets_df,
            [*key_cols, RANGE_BUCKET],
            "inner",
            match_nulls=True,
        )
        .withColumns(running_totals)
        .select(
            *df.columns, *running_totals, *(f"{name}_total" for name in weight_cols)
        )
    )


def value_counts(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with ``count``, ``count_below`` and ``count_total``."""
    return with_running_totals(
        df.groupBy(*key_cols, value_col).count(), key_cols, value_col, ["count"]
    )


def quantile_class(weight_col: str, num_classes: int) -> Column:
    """Compute the quantile class (1 to ``num_classes``) from running totals. Ties share a class."""
    return F.expr(
        f"1 + ({num_classes} * {weight_col}_below) div {weight_col}_total"
    ).cast("int")


def average_rank(weight_col: str) -> Column:
    """Compute the 1-based rank from running totals, assigning ties their average rank."""
    return F.col(f"{weight_col}_below") + (F.col(weight_col) + 1) / 2
