"""Survey item analysis: summary statistics, pairwise correlations and association with trust."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmart.codebook import HOME_STATE, ITEMS, TRUST, TRUST_CODES
from civicmart.functions.numbers import sum_columns, rounded_ratio
from civicmart.functions.survey import (
    is_valid_answer,
    is_credible,
    is_eligible,
    res_state,
)
from civicmart.operators.items import count_item_codes, compute_pair_moments
from civicmart.storage.warehouse import Warehouse

_TOP_BOX = (1, 2)
_NEGLIGIBLE_CORRELATION = 1e-9


def survey_item_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the mean answer and top-box share (codes 1 and 2) by wave, state and item.

    A missing answer excludes the respondent from that item only.
    """
    survey = Warehouse(spark, data_dir, warehouse_dir).answers()
    code, row_count = F.col("code"), F.col("rows")
    top_box_count = F.sum(F.when(code.isin(*_TOP_BOX), row_count).otherwise(0))
    return (
        count_item_codes(survey.filter(is_credible()), ["wave", HOME_STATE], ITEMS)
        .filter(
            is_valid_answer(code) & ((F.col("item") != TRUST) | code.isin(*TRUST_CODES))
        )
        .groupBy("wave", res_state(), "item")
        .agg(
            F.sum(row_count).alias("answers"),
            rounded_ratio(F.sum(row_count * code), F.sum(row_count)).alias(
                "mean_answer"
            ),
            rounded_ratio(top_box_count, F.sum(row_count)).alias("top_box_share"),
        )
    )


def survey_item_correlations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Correlate every pair of items across all waves, using pairwise-complete responses."""
    survey = Warehouse(spark, data_dir, warehouse_dir).answers()
    return compute_correlations(
        compute_pair_moments(survey.filter(is_credible()), ITEMS)
    )


def trust_item_association(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute chi-square and Cramer's V between trust and every other item, per wave.

    Only observed codes count toward ``degrees`` (degrees of freedom). Both statistics are null if
    either variable has only one distinct code.
    """
    survey = Warehouse(spark, data_dir, warehouse_dir).answers()
    other_items = [item for item in ITEMS if item != TRUST]
    counts = count_item_codes(
        survey.filter(is_eligible()), ["wave", TRUST], other_items
    )
    return compute_independence_tests(counts.filter(is_valid_answer(F.col("code"))))


def compute_correlations(moments: DataFrame) -> DataFrame:
    """Compute Pearson's r from ``compute_pair_moments`` output; null if either item is constant."""

    def comoment(products_col: str, sum_a_col: str, sum_b_col: str) -> Column:
        """Return the co-moment times the row count; decimals avoid catastrophic cancellation."""
        count, sum_ab, sum_a, sum_b = (
            F.col(name).cast("decimal(18,0)")
            for name in ("respondents", products_col, sum_a_col, sum_b_col)
        )
        return (count * sum_ab - sum_a * sum_b).cast("double")

    variance_product = comoment("squares_a", "sum_a", "sum_a") * comoment(
        "squares_b", "sum_b", "sum_b"
    )
    pearson = F.try_divide(
        comoment("products", "sum_a", "sum_b"), F.sqrt(variance_product)
    )
    correlation = F.when(F.abs(pearson) <= _NEGLIGIBLE_CORRELATION, 0.0).otherwise(
        pearson
    )
    return moments.filter(F.col("item_a") < F.col("item_b")).select(
        "item_a", "item_b", "respondents", correlation.alias("correlation")
    )


def compute_independence_tests(counts: DataFrame) -> DataFrame:
    """Run a chi-square test per wave and item on ``count_item_codes`` output grouped by trust.

    Each contingency table is pivoted to one column per trust code so that empty cells are included.
    """
    observed = {code: F.col(f"observed_{code}") for code in TRUST_CODES}
    margin = {code: F.col(f"margin_{code}") for code in TRUST_CODES}
    item_window = Window.partitionBy("wave", "item")
    cell_counts = [
        F.sum(F.when(F.col(TRUST) == code, F.col("rows")).otherwise(0)).alias(
            f"observed_{code}"
        )
        for code in TRUST_CODES
    ]
    contingency_rows = (
        counts.groupBy("wave", "item", "code")
        .agg(F.sum("rows").alias("rows"), *cell_counts)
        .withColumns(
            {
                f"margin_{code}": F.sum(observed[code]).over(item_window)
                for code in TRUST_CODES
            }
        )
        .withColumn("respondents", sum_columns(margin.values()))
    )

    def chi_square_term(code: int) -> Column:
        expected = F.col("rows").cast("double") * margin[code] / F.col("respondents")
        return F.when(
            margin[code] > 0, (observed[code] - expected) ** 2 / expected
        ).otherwise(0.0)

    num_trust_codes = sum_columns((total > 0).cast("int") for total in margin.values())
    degrees_of_freedom = (F.col("item_codes") - 1) * (F.col("trust_codes") - 1)
    chi_square = F.when(degrees_of_freedom > 0, F.col("chi_square"))
    max_chi_square = F.col("respondents") * (F.least("item_codes", "trust_codes") - 1)
    return (
        contingency_rows.groupBy("wave", "item", "respondents")
        .agg(
            F.count("*").alias("item_codes"),
            F.max(num_trust_codes).alias("trust_codes"),
            F.sum(sum_columns(map(chi_square_term, TRUST_CODES))).alias("chi_square"),
        )
        .select(
            "wave",
            "item",
            "respondents",
            degrees_of_freedom.cast("int").alias("degrees"),
            chi_square.alias("chi_square"),
            F.sqrt(F.try_divide(chi_square, max_chi_square)).alias("cramers_v"),
        )
    )
