"""Empirical Bayes shrinkage of county mean trust toward the state mean.

A response is modelled as the state mean, plus a county random effect with variance t, plus noise
with variance s. For a county with n respondents, the deviation from the state mean is weighted by
n t / (n t + s).
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.codebook import HOME_STATE, TRUST
from civicmart.defaults import SURVEY_WAVE
from civicmart.functions.logic import all_not_null
from civicmart.functions.numbers import clamp
from civicmart.functions.survey import is_eligible, res_state
from civicmart.operators.joins import join_lookup
from civicmart.runtime.scratch import checkpoint
from civicmart.storage.warehouse import Warehouse

_RATIO_GRID = (0.0, *np.logspace(-12, 15, 271))
_BISECTION_STEPS = 60


def county_trust_shrinkage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    wave: int = SURVEY_WAVE
) -> DataFrame:
    """Shrink county mean trust toward the state mean to stabilise small-sample estimates."""
    survey_df = Warehouse(spark, data_dir, warehouse_dir).respondents()
    return shrink_county_means(survey_df.filter(F.col("wave") == wave))


def shrink_county_means(survey_df: DataFrame) -> DataFrame:
    """Return each county's raw, state and shrunk means, estimating t / s by maximum likelihood."""
    county_sums_df = checkpoint(
        survey_df.filter(is_eligible() & all_not_null("county_id", HOME_STATE))
        .groupBy(res_state(), "county_id")
        .agg(
            F.count("*").alias("respondents"),
            F.sum(TRUST).alias("trust_sum"),
            (F.var_pop(TRUST) * F.count("*")).alias("within"),
        )
    )
    state_means_df = county_sums_df.groupBy("res_state").agg(
        (F.sum("trust_sum") / F.sum("respondents")).alias("state_mean")
    )
    means_df = join_lookup(
        county_sums_df, state_means_df, ["res_state"], "inner"
    ).withColumn("raw_mean", F.col("trust_sum") / F.col("respondents"))
    raw_mean = F.col("raw_mean")
    state_mean = F.col("state_mean")

    # The likelihood only needs totals per county sample size. N respondents give fewer than
    # sqrt(2N) distinct sizes, so the result is small enough to collect.
    size_stats_df = means_df.groupBy("respondents").agg(
        F.count("*"), F.sum((raw_mean - state_mean) ** 2), F.sum("within")
    )
    sizes, county_counts, squared_deviations, ss_within = (
        np.array(sorted(size_stats_df.collect()), float).reshape(-1, 4).T
    )
    shrunk_mean = raw_mean
    if ss_within.any():
        signal_to_noise = F.col("respondents") * estimate_variance_ratio(
            sizes, county_counts, squared_deviations, ss_within.sum()
        )
        posterior_mean = state_mean + (raw_mean - state_mean) * signal_to_noise / (
            signal_to_noise + 1
        )
        shrunk_mean = clamp(
            posterior_mean,
            F.least(raw_mean, state_mean),
            F.greatest(raw_mean, state_mean),
        )
    return means_df.select(
        "res_state",
        "county_id",
        "respondents",
        raw_mean,
        state_mean,
        shrunk_mean.alias("shrunk_mean"),
    )


def estimate_variance_ratio(
    sizes: np.ndarray,
    county_counts: np.ndarray,
    squared_deviations: np.ndarray,
    ss_within: float,
) -> float:
    """Return the maximum likelihood estimate of the variance ratio t / s.

    For each county sample size, the arrays hold the number of counties and the sum of their
    squared deviations from the state mean. ``ss_within`` is the within-county sum of squares.
    The optimal s follows from the ratio, so it is profiled out. The profile deviance can have
    several local minima, so all of them are compared.
    """
    num_obs = sizes @ county_counts

    def weighted_ss(ratio: float) -> float:
        return ss_within + (sizes * squared_deviations / (1 + sizes * ratio)).sum()

    def deviance(ratio: float) -> float:
        return num_obs * np.log(weighted_ss(ratio)) + county_counts @ np.log1p(
            sizes * ratio
        )

    def is_decreasing(ratio: float) -> bool:
        precision = sizes / (1 + sizes * ratio)
        return county_counts @ precision < num_obs * (
            squared_deviations @ precision**2
        ) / weighted_ss(ratio)

    def find_local_minimum(low: float, high: float) -> float:
        for _ in range(_BISECTION_STEPS):
            middle = (low + high) / 2
            low, high = (middle, high) if is_decreasing(middle) else (low, middle)
        return high

    local_minima = [
        find_local_minimum(low, high)
        for low, high in pairwise(_RATIO_GRID)
        if is_decreasing(low) and not is_decreasing(high)
    ]
    return float(min([0.0, *local_minima], key=deviance))
