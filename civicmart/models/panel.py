"""Two-way fixed-effects panel regression of respondent trust on county economic indicators.

Person effects are removed by demeaning each column. There are few waves, so wave effects are
modelled as dummy variables. Only aggregates such as cross-product sums are collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicmart.codebook import TRUST
from civicmart.functions.logic import all_positive
from civicmart.functions.numbers import sum_columns
from civicmart.functions.survey import is_eligible
from civicmart.models.features import product_column_name, product_sums
from civicmart.operators.frames import create_empty_df
from civicmart.operators.indicators import Histories, join_source_as_of
from civicmart.operators.joins import join_lookup
from civicmart.operators.skew import with_group_aggregates
from civicmart.runtime.scratch import checkpoint
from civicmart.storage.warehouse import Warehouse

TERMS = ("log_gdp_per_capita", "log_income", "log_prices")

_RESULT_SCHEMA = """
    term string, coefficient double, std_error double,
    observations bigint, people bigint, counties bigint
"""
# The terms are treated as collinear if any linear combination retains at most this fraction of its
# variance.
_MIN_VARIATION = 1e-10


def trust_change_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate how repeat respondents' trust changes with their county's economy.

    Includes person and wave fixed effects, with standard errors clustered by county. Returns an
    empty DataFrame if the coefficients are not identified or fewer than two counties remain.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    panel_df = with_model_terms(
        warehouse.respondents(), warehouse.read("dim_geo"), warehouse.histories()
    )
    return fit_fixed_effects(panel_df)


def with_model_terms(
    survey_df: DataFrame, geo_df: DataFrame, histories: Histories
) -> DataFrame:
    """Join eligible rows in known counties to the ``TERMS`` as of each wave.

    Respondents with only one eligible wave cannot contribute, so they are dropped before the joins.
    """
    eligible_df = survey_df.filter(is_eligible()).selectExpr(
        "case_id", "wave", "county_id AS geo_id", TRUST
    )
    eligible_df = checkpoint(_filter_repeat_respondents(eligible_df))
    waves = _collect_waves(eligible_df)
    county_waves_df = (
        eligible_df.select("geo_id", "wave").distinct().join(geo_df, "geo_id")
    )
    for source in ("gdp", "census", "rpp"):
        county_waves_df = join_source_as_of(
            county_waves_df, source, getattr(histories, source), "wave", waves
        )
    gdp_per_capita = F.col("gdp_value").cast("double") / F.col("total_population")
    log_cols = map(F.log, (gdp_per_capita, "median_household_income", "rpp_value"))
    is_valid = all_positive(
        "gdp_value", "total_population", "median_household_income", "rpp_value"
    )
    terms_df = (
        county_waves_df.filter(is_valid)
        .select("geo_id", "wave", *log_cols)
        .toDF("geo_id", "wave", *TERMS)
    )
    return join_lookup(eligible_df, terms_df, ["geo_id", "wave"], "inner")


def fit_fixed_effects(panel_df: DataFrame) -> DataFrame:
    """Fit the model and return its coefficient table.

    The input must contain ``case_id``, ``wave``, ``geo_id``, the trust column and the ``TERMS``.
    """
    spark = panel_df.sparkSession
    panel_df = checkpoint(panel_df)
    waves = _collect_waves(panel_df)
    wave_dummies = {
        f"wave_{i}": (F.col("wave") == wave).cast("double")
        for i, wave in enumerate(waves)
    }
    columns = [*TERMS, TRUST, *wave_dummies]
    demeaned_df = checkpoint(
        _demean_by_person(panel_df.withColumns(wave_dummies), columns)
    )
    sums = demeaned_df.agg(
        F.count("*").alias("observations"), *product_sums(columns)
    ).first()

    # Each residualiser column holds the weights that partial wave effects out of a term or trust.
    gram = _build_gram_matrix(sums, columns)
    wave_offset = len(TERMS) + 1
    wave_coefficients = (
        np.linalg.pinv(gram[wave_offset:, wave_offset:], _MIN_VARIATION)
        @ gram[wave_offset:, :wave_offset]
    )
    residualiser = np.vstack([np.eye(wave_offset), -wave_coefficients])
    moments = residualiser.T @ gram @ residualiser
    scale = np.sqrt(
        np.diag(gram)[: len(TERMS)] + _MIN_VARIATION * (sums.observations + 1)
    )
    if (
        np.linalg.eigvalsh(moments[:-1, :-1] / np.outer(scale, scale))[0]
        <= _MIN_VARIATION
    ):
        return create_empty_df(spark, StructType.fromDDL(_RESULT_SCHEMA))

    xtx_inv = np.linalg.inv(moments[:-1, :-1])
    coefficients = xtx_inv @ moments[:-1, -1]
    residual = _linear_combination(columns, residualiser @ np.append(-coefficients, 1))
    influence_cols = (
        _linear_combination(columns, weights) * residual
        for weights in (residualiser[:, :-1] @ xtx_inv).T
    )
    county_influence_df = demeaned_df.groupBy("geo_id").agg(
        *(F.sum(col).alias(term) for col, term in zip(influence_cols, TERMS))
    )
    sums_of_squares = (F.sum(F.col(term) ** 2) for term in TERMS)
    county_count, *variances = county_influence_df.agg(
        F.count("*"), *sums_of_squares
    ).first()
    if county_count < 2:
        return create_empty_df(spark, StructType.fromDDL(_RESULT_SCHEMA))
    # Count separately: a distinct count in the main aggregation would shuffle every sum per person.
    person_count = demeaned_df.select("case_id").distinct().count()
    count_cols = (
        [count] * len(TERMS)
        for count in (sums.observations, person_count, county_count)
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    table = pa.table(
        [list(TERMS), coefficients, np.sqrt(variances), *count_cols], names=schema.names
    )
    return spark.createDataFrame(table, schema)


def _collect_waves(rows: DataFrame) -> list[int]:
    return sorted(wave for (wave,) in rows.select("wave").dropna().distinct().collect())


def _demean_by_person(panel_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Subtract each person's mean from the columns, keeping only people with at least two waves."""
    means = {f"mean_{name}": F.avg(name) for name in columns}
    demeaned_cols = (
        (F.col(name) - F.col(f"mean_{name}")).alias(name) for name in columns
    )
    return _filter_repeat_respondents(panel_df, **means).select(
        "case_id", "geo_id", *demeaned_cols
    )


def _filter_repeat_respondents(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep respondents with at least two waves and add the given per-respondent aggregates."""
    wave_bounds = {"first_wave": F.min("wave"), "last_wave": F.max("wave")}
    with_bounds_df = with_group_aggregates(
        rows, ["case_id"], {**wave_bounds, **aggregates}
    )
    return with_bounds_df.filter(F.col("first_wave") < F.col("last_wave")).drop(
        *wave_bounds
    )


def _build_gram_matrix(sums: Row, columns: Sequence[str]) -> np.ndarray:
    return np.array(
        [[sums[product_column_name(a, b)] or 0.0 for a in columns] for b in columns]
    )


def _linear_combination(columns: Sequence[str], weights: np.ndarray) -> Column:
    return sum_columns(
        F.col(name) * weight for name, weight in zip(columns, weights.tolist())
    )
