"""Steps that filter and aggregate survey responses into the state summary, for all waves."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.codebook import CONCERN, SERIOUSNESS, TRUST
from civicmart.functions import survey
from civicmart.operators.trust import aggregate_trust_by_state_and_wave
from civicmart.storage.warehouse import Warehouse


def rename_coded_columns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all survey responses with descriptive names for the summary's four coded columns."""
    return _read_valid_rows(Warehouse(spark, data_dir, warehouse_dir), F.lit(True))


def filter_eligible(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the survey responses with no eligibility concern."""
    return _read_valid_rows(
        Warehouse(spark, data_dir, warehouse_dir), survey.has_no_concern()
    )


def filter_serious(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the survey responses, excluding respondents who reported answering carelessly."""
    return _read_valid_rows(
        Warehouse(spark, data_dir, warehouse_dir), survey.is_serious()
    )


def filter_valid_scale(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the survey responses with a valid answer to the trust question."""
    return _read_valid_rows(
        Warehouse(spark, data_dir, warehouse_dir), survey.is_on_scale(TRUST)
    )


def conditional_count(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the respondent count, trust score sum and top-box count per wave and state."""
    responses_df = Warehouse(spark, data_dir, warehouse_dir).answers()
    eligible_df = responses_df.filter(survey.is_eligible())
    return eligible_df.groupBy("wave", survey.res_state()).agg(
        *survey.trust_aggregates()
    )


def round_decimal(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each state's mean trust score before and after rounding."""
    unrounded = F.col("trust_sum") / F.col("respondents")
    return conditional_count(spark, data_dir, warehouse_dir).select(
        "wave",
        "res_state",
        unrounded.alias("unrounded"),
        survey.mean_trust().alias("rounded"),
    )


def group_mean(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each state's mean trust score."""
    responses_df = Warehouse(spark, data_dir, warehouse_dir).answers()
    return aggregate_trust_by_state_and_wave(responses_df).drop("perct_trust_in_gov")


def top_box_share(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each state's share of respondents who trust government always or most of the time."""
    responses_df = Warehouse(spark, data_dir, warehouse_dir).answers()
    return aggregate_trust_by_state_and_wave(responses_df).drop("avg_trust_in_gov")


def _read_valid_rows(warehouse: Warehouse, condition: Column) -> DataFrame:
    """Read responses matching ``condition``. ``case_id`` is null for rows loaded from survey files."""
    responses_df = warehouse.answers()
    case_id = (
        F.col("case_id")
        if "case_id" in responses_df.columns
        else F.lit(None).cast("bigint")
    )
    return responses_df.filter(condition).select(
        case_id.alias("case_id"),
        "wave",
        survey.res_state(),
        F.col(CONCERN).alias("eligible_concern"),
        F.col(SERIOUSNESS).alias("eligible_surv_seriousness"),
        F.col(TRUST).alias("trust_in_gov"),
    )
