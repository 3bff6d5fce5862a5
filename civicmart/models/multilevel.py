"""Multilevel estimates of county trust from survey responses, economic features and state effects.

Each response is decomposed into a component explained by the respondent's covariates, using
within-county slopes, and a residual. Each component's county mean is shrunk towards the prediction
from the county's state and economic features. The components are pooled separately because
demographic composition and residual attitudes may have different between-county variances.
Counties without respondents use the prediction alone.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.codebook import AGE, EDUCATION, INCOME_BAND, PARTY, SCALES, SEX, TRUST
from civicmart.defaults import SURVEY_WAVE
from civicmart.functions.numbers import sum_columns, clamp
from civicmart.functions.survey import age_band, is_eligible, answer_or_null
from civicmart.models.features import (
    ECONOMIC_FEATURES,
    county_features,
    product_column_name,
    product_sums,
    standardise,
)
from civicmart.models.pooling import CountySums, PooledModel, fit_pooled
from civicmart.runtime.scratch import checkpoint
from civicmart.storage.warehouse import Warehouse

_COVARIATES = (PARTY, AGE, EDUCATION, SEX, INCOME_BAND)
_PREDICTORS = ("intercept", *ECONOMIC_FEATURES)
_COMPONENTS = ("explained", "rest")

# Weak prior, worth this many respondents, that responses have unit variance and covariates explain
# a small part of it. Prevents a zero noise variance on sparse data.
_PRIOR_RESPONDENTS = 4
_PRIOR_NOISE_VARIANCE = {"explained": 0.05, "rest": 0.95}
# The asinh transform turns from linear to logarithmic at about this many standard deviations,
# which dampens outliers caused by data errors.
_BEND = 3.0
_Z_95 = 1.96


def county_trust_multilevel(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    wave: int = SURVEY_WAVE,
) -> DataFrame:
    """Estimate mean trust with a 95% interval for every county, including unsampled ones.

    ``raw_mean`` is the county's sample mean and ``estimate`` is the model estimate. Counties with
    fewer respondents are shrunk further towards the prediction from their state and economy.
    """
    return _estimate_wave(Warehouse(spark, data_dir, warehouse_dir), wave)


def county_trust_poststratified(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    wave: int = SURVEY_WAVE,
) -> DataFrame:
    """Estimate trust among each county's adults, poststratified by census sex, age and education.

    This corrects for sample composition. The schema matches ``county_trust_multilevel``. For
    counties without a valid count in ``county_adults``, composition is estimated from the sample.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    return _estimate_wave(warehouse, wave, warehouse.read("county_adults"))


def estimate_counties(
    survey_df: DataFrame,
    features_df: DataFrame,
    state_ids: list[int],
    adults_df: DataFrame | None = None,
) -> DataFrame:
    """Estimate trust for each county in ``features_df``.

    Counties outside ``state_ids`` are pooled as one additional state. If ``adults_df`` is given,
    the model uses the census covariates and takes their distribution from the census.

    The survey is scanned once and aggregated by county. The driver collects one row of sums for
    the slopes and one per state and sample size; n respondents give under sqrt(2n) distinct sizes.
    """
    census_covariates = _encode_census_covariates(
        F.col(SEX), age_band(), F.col(EDUCATION)
    )
    covariates = _scale_covariates() if adults_df is None else census_covariates
    state_idx = F.array_position(
        F.lit(state_ids).cast("array<bigint>"), F.col("state_id")
    )
    county_df = checkpoint(
        features_df.join(
            _aggregate_county_moments(survey_df, covariates), "geo_id", "left"
        ).withColumn("state", state_idx)
    )
    slopes, noise_variances = _fit_covariates(county_df, list(covariates))

    explained = sum_columns(
        F.col(name) * slope for name, slope in zip(covariates, slopes, strict=True)
    )
    inputs_df = (
        standardise(county_df, ECONOMIC_FEATURES)
        .fillna(0, ["state", "respondents", *covariates, TRUST])
        .select(
            "geo_id",
            "state_id",
            "state",
            "respondents",
            TRUST,
            F.lit(1.0).alias("intercept"),
            *(
                (F.asinh(F.col(name) / _BEND) * _BEND).alias(name)
                for name in ECONOMIC_FEATURES
            ),
            explained.alias("explained"),
            (F.col(TRUST) - explained).alias("rest"),
        )
    )
    sums = _sum_by_state_and_size(inputs_df, state_count=len(state_ids) + 1)
    models = {
        component: fit_pooled(sums[component], noise_variances[component])
        for component in _COMPONENTS
    }

    if adults_df is None:
        inputs_df = inputs_df.withColumn("counted", F.lit(None).cast("double"))
    else:
        census_df = _compute_census_means(adults_df).select(
            "geo_id", explained.alias("counted")
        )
        inputs_df = inputs_df.join(census_df, "geo_id", "left")
    estimate = _scale_midpoint(TRUST) + F.col("fit.offset")
    margin = _Z_95 * F.col("fit.std_error")
    raw_mean = _scale_midpoint(TRUST) + F.col(TRUST)
    return inputs_df.withColumn("fit", _build_prediction(models)).select(
        "geo_id",
        "state_id",
        "respondents",
        F.when(F.col("respondents") > 0, raw_mean).alias("raw_mean"),
        clamp(estimate, *SCALES[TRUST]).alias("estimate"),
        "fit.std_error",
        clamp(estimate - margin, *SCALES[TRUST]).alias("ci_low"),
        clamp(estimate + margin, *SCALES[TRUST]).alias("ci_high"),
    )


def _estimate_wave(
    warehouse: Warehouse, wave: int, adults_df: DataFrame | None = None
) -> DataFrame:
    # Safe to collect: the state dimension is small and does not grow with the other tables.
    states = warehouse.read("dim_state").select("state_id").collect()
    return estimate_counties(
        warehouse.respondents().where(F.col("wave") == wave),
        county_features(warehouse.read("dim_geo"), warehouse.histories()),
        sorted(state.state_id for state in states),
        adults_df,
    )


def _scale_midpoint(name: str) -> float:
    return sum(SCALES[name]) / 2


def _scale_covariates() -> dict[str, Column]:
    """Rescale each covariate to [-1, 1], with null for missing answers."""
    return {
        name: (answer_or_null(name) - _scale_midpoint(name))
        / (SCALES[name][1] - _scale_midpoint(name))
        for name in _COVARIATES
    }


def _encode_census_covariates(
    sex: Column, age_group: Column, education: Column
) -> dict[str, Column]:
    """Effect-code the census covariates, with the first category of each as the reference (-1)."""
    categories = {
        "sex": (sex, (1, 2)),
        "age": (age_group, ("18-34", "35-64", "65+")),
        "education": (education, (1, 2, 3, 4, 5)),
    }
    return {
        f"{name}_{i}": F.when(covariate == level, 1.0)
        .when(covariate == reference, -1.0)
        .otherwise(0.0)
        for name, (covariate, (reference, *levels)) in categories.items()
        for i, level in enumerate(levels)
    }


def _compute_census_means(adults_df: DataFrame) -> DataFrame:
    """Average each census covariate by county, weighted by adult count. Skips missing counts."""
    covariates = _encode_census_covariates(
        F.col("sex"), F.col("age_band"), F.col("education")
    )
    count = F.col("adults").cast("double")
    means = (
        (F.sum(covariate * count) / F.sum(count)).alias(name)
        for name, covariate in covariates.items()
    )
    return adults_df.where(count > 0).groupBy("geo_id").agg(*means)


def _aggregate_county_moments(
    survey_df: DataFrame, covariates: dict[str, Column]
) -> DataFrame:
    """Compute per-county means and cross-product sums of the covariates and midpoint-centred trust.

    Missing covariates are imputed with 0, the scale midpoint.
    """
    variables = {**covariates, TRUST: F.col(TRUST) - _scale_midpoint(TRUST)}
    imputed_cols = (
        F.coalesce(column, F.lit(0.0)).alias(name) for name, column in variables.items()
    )
    return (
        survey_df.where(is_eligible())
        .select(F.col("county_id").alias("geo_id"), *imputed_cols)
        .groupBy("geo_id")
        .agg(
            F.count("*").alias("respondents"),
            *(F.avg(name).alias(name) for name in variables),
            *product_sums(list(variables)),
        )
    )


def _fit_covariates(
    county_df: DataFrame, covariates: list[str]
) -> tuple[list[float], dict[str, float]]:
    """Regress trust on covariates within counties; return the slopes and component variances."""
    variables = [*covariates, TRUST]
    scatter_exprs = [
        f"sum({product_column_name(left, right)} - respondents * {left} * {right})"
        for left in variables
        for right in variables
    ]
    totals = county_df.selectExpr("sum(respondents - 1)", *scatter_exprs).first()
    dof, *sums = (total or 0 for total in totals)
    scatter = np.reshape(sums, (len(variables), -1))
    prior = _PRIOR_RESPONDENTS * np.eye(len(covariates))
    slopes = np.linalg.solve(scatter[:-1, :-1] + prior, scatter[:-1, -1])
    explained = slopes @ scatter[:-1, -1]
    sums_of_squares = {"explained": explained, "rest": scatter[-1, -1] - explained}
    return slopes.tolist(), {
        component: (sums_of_squares[component] + _PRIOR_RESPONDENTS * prior_variance)
        / (dof + _PRIOR_RESPONDENTS)
        for component, prior_variance in _PRIOR_NOISE_VARIANCE.items()
    }


def _sum_by_state_and_size(
    inputs_df: DataFrame, state_count: int
) -> dict[str, CountySums]:
    """Sum each component's cross-products over sampled counties, by state and sample size."""
    group_sums = (
        inputs_df.where(F.col("respondents") > 0)
        .groupBy("state", "respondents")
        .agg(*product_sums((*_PREDICTORS, *_COMPONENTS)))
        .toArrow()
    )

    def build_county_sums(component: str) -> CountySums:
        names = (*_PREDICTORS, component)
        products = [
            [group_sums[product_column_name(a, b)].to_numpy() for a in names]
            for b in names
        ]
        states = group_sums["state"].to_numpy()
        sample_sizes = group_sums["respondents"].to_numpy()
        return CountySums(state_count, states, sample_sizes, np.transpose(products))

    return {component: build_county_sums(component) for component in _COMPONENTS}


def _build_prediction(models: dict[str, PooledModel]) -> Column:
    """Combine both components into an ``offset`` from the scale midpoint and its ``std_error``."""

    @F.pandas_udf("offset double, std_error double")
    def predict(batch: pd.DataFrame) -> pd.DataFrame:
        shared_inputs = [
            batch[names].to_numpy()
            for names in ("state", list(_PREDICTORS), "respondents")
        ]
        explained, residual = (
            models[component].predict(*shared_inputs, batch[component].to_numpy())
            for component in _COMPONENTS
        )
        # Where available, the census value replaces the explained estimate and adds no variance.
        census_explained = [batch["counted"], np.zeros(len(batch))]
        offset, variance = (
            np.where(batch["counted"].isna(), explained, census_explained) + residual
        )
        return pd.DataFrame({"offset": offset, "std_error": np.sqrt(variance)})

    return predict(
        F.struct("state", "respondents", "counted", *_PREDICTORS, *_COMPONENTS)
    )
