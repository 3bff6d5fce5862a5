"""Trust aggregations by geography and deduplication of survey responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.codebook import HOME_STATE, TRUST
from civicmart.functions.survey import (
    is_eligible,
    res_state,
    trust_metrics,
    trust_aggregates,
)
from civicmart.operators.picking import get_last_per_key


def aggregate_trust_by_geography(
    survey_df: DataFrame, wave: int, geo_col: str
) -> DataFrame:
    """Compute ``respondents`` and both trust metrics for one wave, grouped by ``geo_col``."""
    return (
        survey_df.filter((F.col("wave") == wave) & is_eligible())
        .groupBy(geo_col)
        .agg(*trust_aggregates())
        .select(geo_col, "respondents", *trust_metrics())
    )


def build_state_summary(survey_df: DataFrame, wave: int) -> DataFrame:
    """Summarise one wave's unweighted trust metrics by state code, with no minimum sample size."""
    return aggregate_trust_by_geography(survey_df, wave, HOME_STATE).select(
        res_state(),
        "avg_trust_in_gov",
        "perct_trust_in_gov",
        F.lit(wave).alias("timeperiod"),
    )


def aggregate_trust_by_state_and_wave(survey_df: DataFrame) -> DataFrame:
    """Compute ``respondents`` and both trust metrics by state code and wave. Supports streaming."""
    return (
        survey_df.filter(is_eligible())
        .groupBy(res_state(), F.col("wave").alias("timeperiod"))
        .agg(*trust_aggregates())
        .select("res_state", "timeperiod", "respondents", *trust_metrics())
    )


def get_latest_responses(survey_df: DataFrame) -> DataFrame:
    """Return the most recently received eligible record for each respondent and wave.

    Ties are broken by the highest trust answer, then the highest state code.
    """
    order_cols = ["received_at", TRUST, HOME_STATE]
    eligible_df = survey_df.filter(is_eligible()).select("case_id", "wave", *order_cols)
    return get_last_per_key(eligible_df, ["case_id", "wave"], order_cols)
