"""Raking (iterative proportional fitting) of survey weights to state, sex and age margins.

A row's final weight is its base weight times a state factor and a factor for its sex-age cell.
State factors are determined by the six cell factors, so fitting runs on one row per state. The
survey is scanned only to aggregate the base weights and to apply the fitted factors.

Factors are stored in log space because they diverge if the targets cannot all be met.
"""

from collections.abc import Iterable
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.codebook import SEX
from civicmart.defaults import SURVEY_WAVE
from civicmart.functions.numbers import sum_columns
from civicmart.functions.survey import (
    age_band,
    has_valid_weight,
    is_eligible,
    is_on_scale,
    res_state,
)
from civicmart.operators.joins import broadcast_if_small, join_lookup
from civicmart.operators.picking import filter_latest_period
from civicmart.runtime.scratch import checkpoint
from civicmart.storage.warehouse import Warehouse

SEX_SHARES = {1: 0.49, 2: 0.51}
AGE_SHARES = {"18-34": 0.3, "35-64": 0.5, "65+": 0.2}

TOLERANCE = 1e-9
MAX_ITERATIONS = 200

_CELLS = tuple(product(SEX_SHARES, AGE_SHARES))


def rake_survey_weights(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    wave: int = SURVEY_WAVE,
) -> DataFrame:
    """Rake one wave's weights to each state's census adult population and to sex and age shares.

    Writes each retained row's ``raked_weight`` to the ``raked_weights`` table. Returns the totals
    and raking factor by state, sex and age band.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    survey_df = warehouse.respondents().filter(F.col("wave") == wave)
    targets_df = filter_latest_period(warehouse.read("census_history")).selectExpr(
        "geo_id AS res_state", "over16_population AS target"
    )
    return (
        warehouse.rebuild(
            "raked_weights", rake(survey_df, targets_df.filter(F.col("target") > 0))
        )
        .groupBy("res_state", "sex", "age_band")
        .agg(
            F.count("*").alias("respondents"),
            F.sum("raked_weight").alias("raked_total"),
            F.max("factor").alias("factor"),
        )
    )


def rake(survey_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Rake the weights of eligible rows with a valid weight, sex, adult age and state target."""
    valid_df = (
        survey_df.filter(
            is_eligible()
            & has_valid_weight()
            & is_on_scale(SEX)
            & age_band().isNotNull()
        )
        .withColumns({"sex": F.col(SEX), "age_band": age_band()})
        .select(
            "case_id",
            "wave",
            "received_at",
            res_state(),
            "sex",
            "age_band",
            "sample_weight",
        )
    )
    cell_conditions = [
        (F.col("sex") == sex) & (F.col("age_band") == band) for sex, band in _CELLS
    ]
    cell_weights = (
        F.sum(F.when(condition, F.col("sample_weight")))
        for condition in cell_conditions
    )
    log_weights = F.array(
        *(F.coalesce(F.log(total), F.lit(-np.inf)) for total in cell_weights)
    )
    states_df = checkpoint(
        valid_df.groupBy("res_state")
        .agg(log_weights.alias("log_weights"))
        .join(targets_df, "res_state")
    )
    prev_log_factors, log_factors = _fit_raking_factors(states_df)

    state_factors_df = _scale_states(states_df, prev_log_factors).select(
        "res_state", "log_factor"
    )
    cell_log_factor = F.coalesce(*map(F.when, cell_conditions, log_factors.tolist()))
    return (
        join_lookup(
            valid_df, broadcast_if_small(state_factors_df), ["res_state"], "inner"
        )
        .select(
            *valid_df.columns,
            F.exp(F.col("log_factor") + cell_log_factor).alias("factor"),
        )
        .withColumn("raked_weight", F.col("sample_weight") * F.col("factor"))
    )


def _fit_raking_factors(states_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rake by state, sex and age; return cell log factors before and after the last iteration."""
    log_factors = np.zeros(len(_CELLS))
    cell_total_exprs = [
        f"sum(exp(log_cells[{i}] + log_factor))" for i in range(len(_CELLS))
    ]
    for _ in range(MAX_ITERATIONS):
        prev_log_factors = log_factors
        totals_df = (
            _scale_states(states_df, prev_log_factors)
            .selectExpr(*cell_total_exprs)
            .fillna(0.0)
        )
        totals = np.reshape(totals_df.first(), (len(SEX_SHARES), len(AGE_SHARES)))
        sex_factors = _compute_share_factors(
            totals.sum(axis=1), totals.sum(), SEX_SHARES.values()
        )
        age_factors = _compute_share_factors(
            sex_factors @ totals, totals.sum(), AGE_SHARES.values()
        )
        adjustment = np.outer(sex_factors, age_factors)
        log_factors = prev_log_factors + np.log(adjustment).ravel()
        # Each margin matches after its own step, so all still match if later steps change nothing.
        if (
            np.abs(np.concatenate([adjustment[totals > 0], age_factors]) - 1).max()
            <= TOLERANCE
        ):
            break
    return prev_log_factors, log_factors


def _compute_share_factors(
    totals: np.ndarray, population: float, shares: Iterable[float]
) -> np.ndarray:
    """Return the factor that scales each category to its target share, or 1 if it is empty."""
    targets = population * np.fromiter(shares, float)
    return np.divide(targets, totals, out=np.ones_like(totals), where=totals > 0)


def _scale_states(states_df: DataFrame, log_factors: np.ndarray) -> DataFrame:
    """Add adjusted ``log_cells`` and the ``log_factor`` that scales each state to its target."""
    log_cells = F.zip_with(
        "log_weights",
        F.lit(log_factors),
        lambda log_weight, log_factor: log_weight + log_factor,
    )
    max_log_cell = F.array_max("log_cells")
    shifted_exp_sum = sum_columns(
        F.exp(F.col("log_cells")[i] - max_log_cell) for i in range(len(_CELLS))
    )
    return states_df.withColumn("log_cells", log_cells).withColumn(
        "log_factor", F.log(F.col("target") / shifted_exp_sum) - max_log_cell
    )
