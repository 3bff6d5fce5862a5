"""Least squares models: trust on respondent attributes per wave, and GDP trend per geography."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmart.codebook import AGE, EDUCATION, INCOME_BAND, PARTY, TRUST
from civicmart.functions.logic import all_of
from civicmart.functions.survey import is_eligible, is_on_scale
from civicmart.models.features import product_column_name, product_sums
from civicmart.operators.indicators import with_county_income
from civicmart.runtime.shipping import pickle_module_by_value
from civicmart.storage.warehouse import Warehouse

pickle_module_by_value(__name__)

_RESPONDENT_TERMS = {
    "party": PARTY,
    "age": AGE,
    "education": EDUCATION,
    "income_band": INCOME_BAND,
}
_COUNTY_TERM = "log_county_income"
_TERMS = ("intercept", *_RESPONDENT_TERMS, _COUNTY_TERM)

# Terms are collinear if their Gram matrix, scaled to a unit diagonal, has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12

_FIT_SCHEMA = (
    "wave int, term string, coefficient double, std_error double, "
    "respondents bigint, r_squared double"
)


def trust_linear_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Regress trust on party, age, education, income band and log county income for each wave.

    Waves with too few respondents, constant trust or collinear predictors are omitted.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return regress_trust(warehouse.respondents(), warehouse.read("census_history"))


def gdp_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    year: int = 2025,
) -> DataFrame:
    """Forecast GDP at a constant growth rate for each geography with at least three years of data.

    ``growth_factor`` is the annual growth multiplier. ``error_factor`` is the multiplicative
    residual standard error, which is 1 for a perfect fit. Only positive GDP values are used.
    """
    return project_trends(
        Warehouse(spark, data_dir, warehouse_dir).read("gdp_history"), year
    )


def regress_trust(survey_df: DataFrame, census_df: DataFrame) -> DataFrame:
    """Fit an ordinary least squares (OLS) model of trust per wave from cross-product sums.

    The sums are pre-aggregated by county before the county income join, then rolled up by wave,
    so each wave's normal equations are solved from a single row.
    """
    complete_df = survey_df.where(
        is_eligible() & all_of(map(is_on_scale, _RESPONDENT_TERMS.values()))
    )
    respondent_terms = {term: F.col(name) for term, name in _RESPONDENT_TERMS.items()}
    columns = {"intercept": F.lit(1), **respondent_terms, "trust": F.col(TRUST)}
    county_sums_df = (
        complete_df.withColumns(columns)
        .groupBy("wave", "county_id")
        .agg(*product_sums(list(columns)))
    )

    def build_wave_sum_sql(*pair: str) -> str:
        """Build the SQL expression for a variable pair's cross-product sum over a wave.

        The county term is constant within a county, so it scales the intercept's sums.
        """
        sum_col = product_column_name(
            *("intercept" if name == _COUNTY_TERM else name for name in pair)
        )
        return (
            f"double(sum({sum_col}{' * ln(county_income)' * pair.count(_COUNTY_TERM)}))"
        )

    variables = (*_TERMS, "trust")
    products_sql = ", ".join(
        build_wave_sum_sql(left, right) for left in variables for right in variables
    )
    return (
        with_county_income(county_sums_df, census_df)
        .groupBy("wave")
        .agg(F.expr(f"array({products_sql}) AS products"))
        .mapInPandas(_solve_waves, _FIT_SCHEMA)
    )


def project_trends(history_df: DataFrame, year: int) -> DataFrame:
    """Fit a log-linear trend to each geography's GDP before ``year`` and extrapolate to it."""
    points_df = history_df.where(
        (F.col("datavalue") > 0) & (F.col("timeperiod") < year)
    ).select(
        "geofips",
        (F.col("timeperiod").cast("double") - year).alias("x"),
        F.log("datavalue").alias("y"),
    )
    geo_window = Window.partitionBy("geofips")
    trend_exprs = {
        "slope": F.regr_slope("y", "x").over(geo_window),
        "level": F.regr_intercept("y", "x").over(geo_window),
    }
    residual = F.col("y") - F.col("level") - F.col("slope") * F.col("x")
    return (
        points_df.withColumns(trend_exprs)
        .groupBy("geofips")
        .agg(
            F.count("*").cast("int").alias("years_used"),
            F.exp(F.max("slope")).alias("growth_factor"),
            F.exp(F.max("level")).alias("forecast_value"),
            F.exp(F.sqrt(F.try_divide(F.sum(residual**2), F.count("*") - 2))).alias(
                "error_factor"
            ),
        )
        .where(F.col("years_used") >= 3)
    )


def _solve_waves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for wave, cross_products in batch.itertuples(index=False):
            fit = _solve_ols(np.reshape(cross_products, (len(_TERMS) + 1, -1)))
            if fit is not None:
                yield fit.assign(wave=wave)


def _solve_ols(cross_products: np.ndarray) -> pd.DataFrame | None:
    """Solve OLS from a cross-product matrix with the outcome in its last row and column.

    Return None if there are too few observations, the outcome is constant or the solution is not
    unique.
    """
    gram = cross_products[:-1, :-1]
    xty = cross_products[:-1, -1]
    yty = cross_products[-1, -1]
    num_obs = int(gram[0, 0])
    outcome_sum = int(xty[0])
    ss_total = (num_obs * int(yty) - outcome_sum**2) / num_obs
    if num_obs <= len(_TERMS) or ss_total == 0 or not gram.diagonal().all():
        return None
    scale = np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    if np.linalg.eigvalsh(gram / scale)[0] < _COLLINEARITY_TOLERANCE:
        return None

    coefficients = np.linalg.solve(gram, xty)
    ss_residual = max(yty - coefficients @ xty, 0.0)
    gram_inverse = np.linalg.inv(gram / scale) / scale
    return pd.DataFrame(
        {
            "term": _TERMS,
            "coefficient": coefficients,
            "std_error": np.sqrt(
                gram_inverse.diagonal() * ss_residual / (num_obs - len(_TERMS))
            ),
            "respondents": num_obs,
            "r_squared": 1 - ss_residual / ss_total,
        }
    )
