"""Build SCD Type 2 versions with validity intervals from repeated observations of a value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.logic import all_not_null
from civicmart.operators.picking import get_last_per_key
from civicmart.operators.ranking import RANGE_BUCKET, with_range_buckets
from civicmart.operators.skew import split_hot_keys
from civicmart.runtime.scratch import checkpoint


def build_value_versions(
    observations_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    tiebreak_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one version row for each run of consecutive equal values per key.

    Observations with the same key and ``time_col`` are deduplicated to the last by
    ``tiebreak_cols``; without tiebreakers they must already be unique. Rows with a null key are
    dropped, and values must not be null. The result has the key, a 1-based ``version``, the value,
    ``previous_value``, ``valid_from`` and ``valid_to``, which is null for the current version.

    Regular keys share one shuffle and sort for deduplication and run detection. Hot keys are
    deduplicated map-side before a shuffle, then range-partitioned into time buckets.
    """

    def build_timeline(df: DataFrame) -> DataFrame:
        deduped_df = (
            get_last_per_key(df, [*key_cols, time_col], tiebreak_cols)
            if tiebreak_cols
            else df
        )
        return deduped_df.select(
            *key_cols, value_col, F.col(time_col).alias("valid_from")
        )

    valid_df = observations_df.select(
        *key_cols, value_col, time_col, *tiebreak_cols
    ).filter(all_not_null(*key_cols))
    regular_df, hot_df = split_hot_keys(checkpoint(valid_df), key_cols)
    regular_runs_df = _find_value_runs(
        build_timeline(regular_df.repartition(*key_cols)), key_cols, value_col
    )
    hot_versions_df = _build_bucketed_versions(
        build_timeline(hot_df), key_cols, value_col
    )
    return hot_versions_df.unionByName(
        regular_runs_df.withColumnRenamed("run", "version")
    )


def _find_value_runs(
    timeline_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's value changes, with a ``run`` number and a validity interval."""
    window = Window.partitionBy(*group_cols).orderBy("valid_from")
    return (
        timeline_df.withColumn("previous_value", F.lag(value_col).over(window))
        .filter(~F.col(value_col).eqNullSafe(F.col("previous_value")))
        .withColumns(
            {
                "run": F.row_number().over(window),
                "valid_to": F.lead("valid_from").over(window),
            }
        )
    )


def _build_bucketed_versions(
    timeline_df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Find runs within each range bucket, then merge across boundaries using bucket summaries."""
    runs_df = checkpoint(
        _find_value_runs(
            with_range_buckets(timeline_df, key_cols, "valid_from"),
            [*key_cols, RANGE_BUCKET],
            value_col,
        )
    )
    return (
        runs_df.join(
            _summarise_bucket_boundaries(runs_df, key_cols, value_col),
            [*key_cols, RANGE_BUCKET],
        )
        .filter(F.col("run") > F.col("continued_runs"))
        .select(
            *key_cols,
            (F.col("versions_before") + F.col("run") - F.col("continued_runs"))
            .cast("int")
            .alias("version"),
            value_col,
            F.coalesce("previous_value", "value_before").alias("previous_value"),
            "valid_from",
            F.coalesce("valid_to", "change_after").alias("valid_to"),
        )
    )


def _summarise_bucket_boundaries(
    runs_df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key and bucket with the values needed to merge runs across buckets.

    These are the previous bucket's last value, whether the first run continues it, the number of
    versions in earlier buckets and the time of the first change in later buckets.
    """
    asc_window = Window.partitionBy(*key_cols).orderBy(RANGE_BUCKET)
    desc_window = Window.partitionBy(*key_cols).orderBy(F.desc(RANGE_BUCKET))
    preceding_window, following_window = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (asc_window, desc_window)
    )

    is_continuation = F.col("first_value").eqNullSafe(F.col("value_before"))
    num_new_versions = F.col("runs") - is_continuation.cast("int")
    first_change_time = F.when(is_continuation, F.col("first_end")).otherwise(
        F.col("first_start")
    )
    return (
        runs_df.groupBy(*key_cols, RANGE_BUCKET)
        .agg(
            F.count("*").alias("runs"),
            F.min_by(value_col, "run").alias("first_value"),
            F.max_by(value_col, "run").alias("last_value"),
            F.min("valid_from").alias("first_start"),
            F.min("valid_to").alias("first_end"),
        )
        .withColumn("value_before", F.lag("last_value").over(asc_window))
        .select(
            *key_cols,
            RANGE_BUCKET,
            "value_before",
            is_continuation.cast("int").alias("continued_runs"),
            F.coalesce(F.sum(num_new_versions).over(preceding_window), F.lit(0)).alias(
                "versions_before"
            ),
            F.min(first_change_time).over(following_window).alias("change_after"),
        )
    )
