"""Data quality checks for the stored survey, which keeps every record, including duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.codebook import CODED_COLUMNS
from civicmart.functions.survey import (
    has_no_concern,
    is_credible,
    is_eligible,
    is_trusting,
    mean_trust,
    res_state,
    trust_aggregates,
)
from civicmart.operators.items import count_item_codes
from civicmart.operators.joins import join_lookup
from civicmart.operators.trust import get_latest_responses
from civicmart.storage.warehouse import Warehouse

# 2**14 HyperLogLog registers give a 0.8% standard error and near-exact counts at low cardinality.
_SKETCH_BITS = 14

# Grain labels for the cube over wave and state, indexed by grouping ID.
_GRAINS = ["wave_state", "wave", "state", "all"]


def survey_filter_funnel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows remaining after each of the three eligibility filters, by wave and state.

    Each stage is a subset of the previous one: ``records``, ``no_concern``, ``serious``,
    ``on_scale`` (the respondents used in the summary) and finally ``trusting``.
    """
    survey = Warehouse(spark, data_dir, warehouse_dir).answers()
    return survey.groupBy("wave", res_state()).agg(
        F.count("*").alias("records"),
        F.count_if(has_no_concern()).alias("no_concern"),
        F.count_if(is_credible()).alias("serious"),
        F.count_if(is_eligible()).alias("on_scale"),
        F.count_if(is_eligible() & is_trusting()).alias("trusting"),
    )


def survey_column_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile every coded column per wave: nulls, non-answers, range and mode.

    Any non-negative code counts as an answer here. Ties for the mode go to the smallest code.
    """
    survey = Warehouse(spark, data_dir, warehouse_dir).answers()
    code, row_count = F.col("code"), F.col("rows")
    answer = F.when(code >= 0, code)
    categories = {
        "null_cells": code.isNull(),
        "non_answers": code < 0,
        "answers": code >= 0,
    }
    return (
        count_item_codes(survey, ["wave"], CODED_COLUMNS)
        .groupBy("wave", "item")
        .agg(
            *(
                F.sum(F.when(cond, row_count).otherwise(0)).alias(name)
                for name, cond in categories.items()
            ),
            F.count(answer).alias("distinct_answers"),
            F.min(answer).alias("min_answer"),
            F.max(answer).alias("max_answer"),
            F.min_by(answer, F.when(code >= 0, F.struct(-row_count, code))).alias(
                "top_answer"
            ),
        )
    )


def survey_resend_effect(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each state's published mean trust with the mean after deduplicating respondents.

    The summary counts every resent record. ``avg_trust_once`` uses only each respondent's most
    recently received eligible record in the wave, so it also reflects corrections.
    """
    survey = Warehouse(spark, data_dir, warehouse_dir).respondents()

    def aggregate_by_state(
        df: DataFrame, count_alias: str, mean_alias: str
    ) -> DataFrame:
        metrics = [
            F.col("respondents").alias(count_alias),
            mean_trust().alias(mean_alias),
        ]
        aggregated = df.groupBy("wave", res_state()).agg(*trust_aggregates())
        return aggregated.select("wave", "res_state", *metrics)

    published = aggregate_by_state(
        survey.filter(is_eligible()), "records", "avg_trust_in_gov"
    )
    deduplicated = aggregate_by_state(
        get_latest_responses(survey), "people", "avg_trust_once"
    )
    return join_lookup(
        published, deduplicated, ["wave", "res_state"], match_nulls=True
    ).fillna(0, ["people"])


def approx_survey_reach(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct respondent and county counts by wave, by state and overall.

    HyperLogLog sketches are built once per wave and state, then merged for the coarser grains.
    """
    survey = Warehouse(spark, data_dir, warehouse_dir).respondents()
    id_columns = {"people": "case_id", "counties": "county_id"}
    sketches = survey.groupBy("wave", res_state()).agg(
        F.count("*").alias("records"),
        *(
            F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
            for name, column in id_columns.items()
        ),
    )
    return (
        sketches.cube("wave", "res_state")
        .agg(
            F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
            F.sum("records").alias("records"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
        .select("grain", "wave", "res_state", "records", *id_columns)
    )
