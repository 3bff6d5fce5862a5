"""Deduplication and top-N selection by key. Rows are reduced before the shuffle to handle skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_cols`` values for each key. Nulls sort first."""
    return _deduplicate_by_key(df, key_cols, order_cols, F.min_by)


def get_last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_cols`` values for each key."""
    return _deduplicate_by_key(df, key_cols, order_cols, F.max_by)


def get_top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based rank in ``place``.

    Spark rewrites the filter as a group limit that each task applies before the shuffle, as long
    as ``n`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def filter_latest_period(history: DataFrame) -> DataFrame:
    """Filter to the table's latest ``timeperiod``, with no per-geography fallback to older ones."""
    return history.filter(
        F.col("timeperiod") == history.select(F.max("timeperiod")).scalar()
    )


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    deduped_df = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_cols)).alias("_chosen")
    )
    return deduped_df.select(
        *(name if name in key_cols else f"_chosen.{name}" for name in df.columns)
    )
