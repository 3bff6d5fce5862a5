"""Feature engineering helpers shared across models."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.logic import all_positive
from civicmart.operators.indicators import Histories, join_histories, counties

ECONOMIC_FEATURES = ("log_output", "log_income", "price_index", "employment")


def county_features(geo_df: DataFrame, histories: Histories) -> DataFrame:
    """Return the latest ``ECONOMIC_FEATURES`` for each county.

    A feature is null unless all of its inputs are positive.
    """

    def safe_divide(numerator: str, denominator: str) -> Column:
        return F.when(
            all_positive(numerator, denominator),
            F.try_divide(F.col(numerator).cast("double"), denominator),
        )

    return join_histories(counties(geo_df), histories.latest()).select(
        "geo_id",
        "state_id",
        F.log(safe_divide("gdp_value", "total_population")).alias("log_output"),
        F.log("median_household_income").alias("log_income"),
        F.when(all_positive("rpp_value"), F.col("rpp_value").cast("double")).alias(
            "price_index"
        ),
        safe_divide("civ_employed", "civ_labor_force_total").alias("employment"),
    )


def standardise(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature to zero mean and unit variance.

    Nulls and constant features become 0. Scans the input twice.
    """

    def build_stats_expr(name: str) -> Column:
        stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        return F.struct(F.avg(name), stddev)

    def to_z_score(name: str, mean: float | None, stddev: float | None) -> Column:
        return (
            F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0))
            if stddev
            else F.lit(0.0)
        )

    feature_stats = zip(
        features, df.agg(*map(build_stats_expr, features)).first(), strict=True
    )
    return df.withColumns(
        {name: to_z_score(name, *stats) for name, stats in feature_stats}
    )


def product_column_name(left: str, right: str) -> str:
    """Return the ``product_sums`` output column name for a pair of columns."""
    return "_x_".join(sorted((left, right)))


def product_sums(columns: Sequence[str]) -> list[Column]:
    """Build a sum-of-products aggregate for each pair of columns, including squares."""
    return [
        F.expr(f"sum({left} * {right}) AS {product_column_name(left, right)}")
        for left, right in combinations_with_replacement(columns, 2)
    ]
