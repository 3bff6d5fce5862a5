"""Survey-only trust analysis: wave changes, weighted estimates, demographics, panel transitions."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmart.codebook import EDUCATION, PARTY, SEX, TRUST
from civicmart.functions.survey import (
    age_band,
    has_valid_weight,
    is_eligible,
    is_trusting,
    merge_trust_aggregates,
    res_state,
    answer_or_null,
    trust_metrics,
    trust_aggregates,
)
from civicmart.operators.trust import (
    get_latest_responses,
    aggregate_trust_by_state_and_wave,
)
from civicmart.storage.warehouse import Warehouse

YEARS_BETWEEN_WAVES = 4

# Weights are summed in units of 2**(100 * k) so that their squares neither overflow nor underflow.
_MAGNITUDE_STEP = 100


def survey_wave_change(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise trust by state for every wave, with the change since the state's previous wave."""
    survey = Warehouse(spark, data_dir, warehouse_dir).answers()
    wave_window = Window.partitionBy("res_state").orderBy("timeperiod")
    mean = F.col("avg_trust_in_gov")
    share = F.col("perct_trust_in_gov")
    return aggregate_trust_by_state_and_wave(survey).withColumns(
        {
            "previous_timeperiod": F.lag("timeperiod").over(wave_window),
            "avg_change": (mean - F.lag(mean).over(wave_window)).cast("decimal(12,2)"),
            "perct_change": (share - F.lag(share).over(wave_window)).cast(
                "decimal(12,2)"
            ),
        }
    )


def weighted_trust_estimates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute survey-weighted trust estimates and standard errors by wave and state.

    Only rows with a finite, positive weight are used. ``effective_n`` is Kish's effective sample
    size, and ``std_error`` is the linearised standard error of ``weighted_mean``.
    """
    return compute_weighted_estimates(
        Warehouse(spark, data_dir, warehouse_dir).respondents()
    )


def trust_demographic_cube(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate each wave's trust by party, education, sex and age band, with all subtotals.

    A dimension is ``unknown`` for missing answers and ``all`` where it is rolled up.
    """
    return build_demographic_cube(Warehouse(spark, data_dir, warehouse_dir).answers())


def panel_trust_transitions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count transitions in panel respondents' trust answers between consecutive waves.

    Uses the latest response received per respondent and wave, so corrections take precedence.
    """
    return compute_wave_transitions(
        Warehouse(spark, data_dir, warehouse_dir).respondents()
    )


def compute_weighted_estimates(survey: DataFrame) -> DataFrame:
    """Compute weighted estimates in one pass by summing weights and squared weights per answer."""
    weight = F.col("sample_weight")
    unit = F.col("unit")
    exponent = (F.log2(weight) / _MAGNITUDE_STEP).cast("int") * _MAGNITUDE_STEP
    partial_sums = (
        survey.filter(is_eligible() & has_valid_weight())
        .withColumn("unit", F.pow(2.0, exponent))
        .groupBy("wave", res_state(), TRUST, "unit")
        .agg(
            F.count("*").alias("respondents"),
            F.sum(weight / unit).alias("weight"),
            F.sum((weight / unit) ** 2).alias("squares"),
        )
    )
    window = Window.partitionBy("wave", "res_state")
    scale_factor = unit / F.max(unit).over(window)
    total_weight = F.sum("weight")
    answer = F.col(TRUST)
    std_error = (
        F.sqrt(F.sum(F.col("squares") * (answer - F.col("mean")) ** 2)) / total_weight
    )
    return (
        partial_sums.withColumns(
            {
                "weight": F.col("weight") * scale_factor,
                "squares": F.col("squares") * scale_factor**2,
            }
        )
        .withColumn(
            "mean",
            F.sum(F.col("weight") * answer).over(window) / total_weight.over(window),
        )
        .groupBy("wave", "res_state")
        .agg(
            F.sum("respondents").alias("respondents"),
            F.max("mean").alias("weighted_mean"),
            (F.sum(F.col("weight") * is_trusting().cast("int")) / total_weight).alias(
                "weighted_share"
            ),
            (total_weight**2 / F.sum("squares")).alias("effective_n"),
            F.when(F.min(answer) < F.max(answer), std_error)
            .otherwise(0.0)
            .alias("std_error"),
        )
    )


def build_demographic_cube(survey: DataFrame) -> DataFrame:
    """Build the cube, pre-aggregating at the finest grain so grouping sets expand fewer rows."""
    dimensions = {
        "party": answer_or_null(PARTY),
        "education": answer_or_null(EDUCATION),
        "sex": answer_or_null(SEX),
        "age_band": age_band(),
    }
    sizes = range(len(dimensions) + 1)
    grouping_sets = [
        ["wave", *cols] for size in sizes for cols in combinations(dimensions, size)
    ]
    labels = {
        name: F.coalesce(F.col(name).cast("string"), F.lit("unknown"))
        for name in dimensions
    }
    return (
        survey.filter(is_eligible())
        .groupBy("wave", *(expr.alias(name) for name, expr in dimensions.items()))
        .agg(*trust_aggregates())
        .withColumns(labels)
        .groupingSets(grouping_sets, "wave", *dimensions)
        .agg(*merge_trust_aggregates())
        .fillna("all", list(dimensions))
        .select("wave", *dimensions, "respondents", *trust_metrics())
    )


def compute_wave_transitions(survey: DataFrame) -> DataFrame:
    """Count ``cases`` per transition, with their ``share`` within the starting wave and answer."""
    next_wave_window = (
        Window.partitionBy("case_id")
        .orderBy(F.col("wave").cast("bigint"))
        .rangeBetween(YEARS_BETWEEN_WAVES, YEARS_BETWEEN_WAVES)
    )
    origin_window = Window.partitionBy("from_wave", "from_answer")
    return (
        get_latest_responses(survey)
        .withColumn("to_answer", F.max(TRUST).over(next_wave_window))
        .filter(F.col("to_answer").isNotNull())
        .groupBy(
            F.col("wave").alias("from_wave"),
            (F.col("wave") + YEARS_BETWEEN_WAVES).alias("to_wave"),
            F.col(TRUST).alias("from_answer"),
            "to_answer",
        )
        .agg(F.count("*").alias("cases"))
        .withColumn("share", F.col("cases") / F.sum("cases").over(origin_window))
    )
