"""Bootstrap confidence intervals for mean trust."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.codebook import TRUST, TRUST_CODES
from civicmart.functions.survey import is_eligible, res_state
from civicmart.storage.warehouse import Warehouse

_CI_QUANTILES = (0.025, 0.975)


def trust_bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    resamples: int = 2_000,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for mean trust in each wave and state."""
    survey = Warehouse(spark, data_dir, warehouse_dir).answers()
    return bootstrap_means(survey, resamples)


def bootstrap_means(survey: DataFrame, resamples: int) -> DataFrame:
    """Compute a percentile bootstrap interval for each group's mean answer.

    Sampling n answers with replacement is one multinomial draw over the five answer counts, so the
    cost is independent of group size. Each group has its own seed, so results are reproducible.
    """

    @F.pandas_udf("array<double>")
    def compute_intervals(counts: pd.Series, seeds: pd.Series) -> pd.Series:
        def iter_bounds() -> Iterator[np.ndarray]:
            for group_counts, seed in zip(counts, seeds, strict=True):
                sample_size = group_counts.sum()
                rng = np.random.default_rng(seed % 2**63)
                draws = rng.multinomial(
                    sample_size, group_counts / sample_size, resamples
                )
                yield np.quantile(draws @ TRUST_CODES / sample_size, _CI_QUANTILES)

        return pd.Series(iter_bounds())

    answer_counts = F.array(*(F.count_if(F.col(TRUST) == code) for code in TRUST_CODES))
    return (
        survey.where(is_eligible())
        .groupBy("wave", res_state())
        .agg(
            F.count("*").alias("respondents"),
            F.avg(TRUST).alias("mean_trust"),
            answer_counts.alias("counts"),
        )
        .withColumn(
            "bounds", compute_intervals("counts", F.xxhash64("wave", "res_state"))
        )
        .select(
            "wave",
            "res_state",
            "respondents",
            "mean_trust",
            F.least(F.col("bounds")[0], "mean_trust").alias("ci_low"),
            F.greatest(F.col("bounds")[1], "mean_trust").alias("ci_high"),
        )
    )
