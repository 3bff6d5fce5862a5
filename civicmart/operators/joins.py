"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.logic import all_not_null, any_of
from civicmart.runtime.scratch import checkpoint

_BROADCAST_ROW_LIMIT = 50_000
_MAX_HOT_KEYS = 5_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join a lookup table with few rows per key to a DataFrame whose join keys may be skewed.

    Spark broadcasts the lookup table if it is small enough. Otherwise, adaptive query execution
    (AQE) splits skewed partitions across tasks, but only if the join has its own shuffles and does
    not share partitioning with an adjacent aggregate or window. Null-safe equality partitions by
    expressions that those operators never use, so the join stays eligible anywhere in the plan.
    For the same reason, consecutive lookups should use different join keys.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(*join_keys))
    aliases = {name: f"_lookup_{name}" for name in join_keys}
    predicates = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return df.join(lookup_df.withColumnsRenamed(aliases), predicates, how).drop(
        *aliases.values()
    )


def join_skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], frequency_col: str
) -> DataFrame:
    """Left join a lookup table on null-safe keys, using its ``frequency_col`` to find hot keys.

    A fixed number of the most frequent keys use a broadcast join, so their rows are never shuffled.
    Only the remaining rows are shuffled, and none of their keys can hold more than a small share
    of the data.
    """
    lookup_df = checkpoint(lookup_df)
    # Break ties by hash, because adjacent keys tend to be in the same input file.
    hot_lookup_df = F.broadcast(
        lookup_df.sort(F.desc(frequency_col), F.xxhash64(*join_keys), *join_keys).limit(
            _MAX_HOT_KEYS
        )
    )
    hot_joined_df = join_lookup(df, hot_lookup_df, join_keys, "inner", match_nulls=True)
    remaining_df = join_lookup(df, hot_lookup_df, join_keys, "anti", match_nulls=True)
    return hot_joined_df.unionByName(
        join_lookup(remaining_df, lookup_df, join_keys, match_nulls=True)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if its row count is within the limit.

    Without the hint, Spark would only learn its size after shuffling the large side of the join.
    """
    checkpointed_df = checkpoint(df)
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() <= _BROADCAST_ROW_LIMIT
        else checkpointed_df
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for a DataFrame that grows with the input.

    Spark estimates a scan's size from its files. Keys and measures compress so well that millions
    of rows can fall under the broadcast threshold, and every process would then hold them all in
    memory.
    """
    return df.hint("merge")


def filter_new_keys(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, which may be arbitrarily large."""
    return df.join(
        prevent_broadcast(existing_df.select(*key_cols)), list(key_cols), "left_anti"
    )


def join_as_of(
    df: DataFrame,
    history_df: DataFrame,
    join_key: str,
    *,
    year: str,
    period: str,
    how: str = "left",
    years: Sequence[int] = (),
) -> DataFrame:
    """Join each row to the latest history row for its key where ``period`` <= ``year``.

    ``history_df`` must have one row per key and period, each valid until the key's next period.
    Pass all distinct years in ``df`` as ``years`` to filter out, before the join, history rows that
    are not valid in any of them.
    """
    next_period = F.lead(period).over(Window.partitionBy(join_key).orderBy(period))
    valid_to = F.col("_until")

    def is_valid_at(as_of: Column) -> Column:
        return (F.col(period) <= as_of) & (valid_to.isNull() | (as_of < valid_to))

    intervals_df = history_df.withColumn("_until", next_period)
    if years:
        intervals_df = intervals_df.filter(
            any_of(is_valid_at(F.lit(target_year)) for target_year in years)
        )
    return join_lookup(
        df, intervals_df, [join_key], how, condition=is_valid_at(F.col(year))
    ).drop("_until")
