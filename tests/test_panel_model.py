"""Tests that the fixed-effects model matches OLS with respondent and wave dummy variables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicmart import analysis, models
from civicmart.codebook import TRUST
from civicmart.models.panel import TERMS, fit_fixed_effects, with_model_terms
from civicmart.storage.warehouse import Warehouse
from tests.building import (
    make_geography,
    make_survey_response,
    make_census_history_row,
    make_regional_history_row,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_coefficients_and_standard_errors_match_dummy_variable_ols(spark, small_dir):
    panel_pdf = (
        analysis.respondent_context(spark, small_dir).where("geo_id > 1000").toPandas()
    )
    indicator_cols = [
        "gdp_value",
        "total_population",
        "median_household_income",
        "rpp_value",
    ]
    panel_pdf = panel_pdf.astype(dict.fromkeys(indicator_cols, float))
    panel_pdf = panel_pdf[(panel_pdf[indicator_cols] > 0).all(axis=1)]
    panel_pdf = panel_pdf[panel_pdf.groupby("case_id").wave.transform("nunique") > 1]
    terms = np.log(
        [
            panel_pdf.gdp_value / panel_pdf.total_population,
            panel_pdf[indicator_cols[2]],
            panel_pdf.rpp_value,
        ]
    )
    design_matrix = np.hstack(
        [terms.T, pd.get_dummies(panel_pdf.case_id), pd.get_dummies(panel_pdf.wave)]
    )
    pseudoinverse = np.linalg.pinv(design_matrix, 1e-10)
    coefficients = pseudoinverse @ panel_pdf.trust_in_gov
    influence = pseudoinverse[:3] * (
        panel_pdf.trust_in_gov.values - design_matrix @ coefficients
    )
    std_errors = np.sqrt(
        (pd.DataFrame(influence.T).groupby(panel_pdf.geo_id.values).sum() ** 2).sum()
    )

    result_pdf = models.trust_change_model(spark, small_dir).toPandas()
    result_pdf = result_pdf.set_index("term").loc[list(TERMS)]
    assert result_pdf.coefficient.values == pytest.approx(coefficients[:3], rel=1e-6)
    assert result_pdf.std_error.values == pytest.approx(std_errors, rel=1e-6)
    assert result_pdf.iloc[0, 2:].tolist() == [
        len(panel_pdf),
        panel_pdf.case_id.nunique(),
        panel_pdf.geo_id.nunique(),
    ]


@pytest.mark.parametrize(
    "change",
    [
        "geo_id = 1",
        "log_prices = wave / 7",
        "log_income = 3 * log_prices + case_id",
        "wave = 1",
    ],
)
def test_non_estimable_model_returns_no_rows(spark, change):
    rng = np.random.default_rng(0)
    panel_pdf = pd.DataFrame(rng.normal(5, 1, (60, 4)), columns=[*TERMS, TRUST])
    panel_pdf = panel_pdf.assign(
        case_id=panel_pdf.index // 3,
        wave=panel_pdf.index % 3,
        geo_id=panel_pdf.index // 12,
    )
    assert (
        fit_fixed_effects(spark.createDataFrame(panel_pdf.eval(change))).collect() == []
    )


def test_fit_counts_duplicates_and_excludes_null_ids_and_single_wave_respondents(spark):
    rng = np.random.default_rng(0)
    panel_pdf = pd.DataFrame(rng.normal(5, 1, (60, 4)), columns=[*TERMS, TRUST])
    panel_pdf = panel_pdf.assign(
        case_id=panel_pdf.index // 3,
        wave=panel_pdf.index % 3,
        geo_id=panel_pdf.index // 12,
    )
    panel_df = spark.createDataFrame(panel_pdf)
    null_id_df = panel_df.withColumn("case_id", F.lit(None))
    single_wave_df = panel_df.withColumns(
        {"case_id": F.col("case_id") + 100, "wave": F.lit(7)}
    )
    result_df = fit_fixed_effects(
        panel_df.union(panel_df).union(null_id_df).union(single_wave_df)
    )
    assert (
        collect_sorted_rows(result_df, "observations", "people", "counties")
        == [(120, 20, 5)] * 3
    )
    assert_same_rows(
        result_df.drop("observations"), fit_fixed_effects(panel_df).drop("observations")
    )


def write_panel_inputs(land, visits):
    """Write inputs with one response per (case_id, wave, county_id). Only county 101 has indicators."""
    return land(
        dim_geo=[make_geography(101, "county"), make_geography(102, "county")],
        gdp_history=[make_regional_history_row(101_000, 2015, 5)],
        rpp_history=[make_regional_history_row(101_000, 2015, 99)],
        census_history=[make_census_history_row(101, 2015)],
        survey_responses=[
            make_survey_response(case_id=case_id, wave=wave, county_id=county_id)
            for case_id, wave, county_id in visits
        ],
    )


def test_only_multi_wave_respondents_are_joined_to_counties(spark, land):
    multi_wave_visits = [(1, 2016, 101), (1, 2020, 101), (1, 2020, 101)]
    incomplete_visits = [(1, 2024, None), (1, None, 101)]
    ineligible_visits = [
        (2, 2020, 101),
        (2, 2020, 101),
        (2, None, 101),
        (None, 2016, 101),
        (None, 2020, 101),
    ]
    warehouse = Warehouse(
        spark,
        write_panel_inputs(
            land, [*multi_wave_visits, *incomplete_visits, *ineligible_visits]
        ),
    )
    panel_df = with_model_terms(
        warehouse.respondents(), warehouse.read("dim_geo"), warehouse.histories()
    )
    assert (
        collect_sorted_rows(panel_df, "case_id", "wave", "geo_id") == multi_wave_visits
    )


@pytest.mark.parametrize(
    "visits",
    [[], [(1, 2016, 101), (2, 2020, 101)], [(1, 2016, 101), (1, 2020, 102)]],
    ids=["no responses", "nobody returns", "one wave has figures"],
)
def test_returns_no_rows_when_no_respondent_has_two_usable_waves(spark, land, visits):
    assert (
        models.trust_change_model(spark, write_panel_inputs(land, visits)).collect()
        == []
    )
