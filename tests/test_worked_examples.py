"""Tests against hand-calculated results on small synthetic datasets."""

from math import log, sqrt

from pytest import approx

from civicmart import analysis, quality
from civicmart.codebook import PARTY, SEX
from tests.building import (
    UNPUBLISHED_BODY,
    make_census_cells,
    make_census_payload,
    make_geography,
    make_regional_record,
    make_regional_payload,
    make_survey_response,
    make_census_history_row,
    make_regional_history_row,
)
from tests.comparing import collect_sorted_rows


def test_gini_and_theil_for_two_counties(spark, land):
    # GDP per capita is 1,000 for 75% of the population and 5,000 for the rest: a mean of 2,000.
    data_dir = land(
        dim_geo=[make_geography(geo_id, "county", state_id=6) for geo_id in (1, 2, 3)],
        gdp_history=[
            make_regional_history_row(1000 * geo_id, 2022, gdp)
            for geo_id, gdp in ((1, 3), (2, 5), (3, 0))
        ],
        census_history=[
            make_census_history_row(geo_id, 2022, total_population=population)
            for geo_id, population in ((1, 3000), (2, 1000))
        ],
    )
    gini = 2 * 0.75 * 0.25 * 4_000 / 4_000
    theil = 0.375 * log(0.5) + 0.625 * log(2.5)
    expected_metrics = (2, approx(2_000), approx(gini), approx(theil))
    actual = collect_sorted_rows(analysis.regional_inequality(spark, data_dir))
    assert actual == [(2022, None, *expected_metrics), (2022, 6, *expected_metrics)]


def test_trust_income_correlation_with_tied_ranks(spark, land):
    # Trust scores 1, 2, 2, 5 have ranks 1, 2.5, 2.5, 4. Incomes 10, 30, 20, 40 rank 1, 3, 2, 4.
    states = {1: (1, 10), 2: (2, 30), 3: (2, 20), 4: (5, 40), 5: (3, -666_666_666)}
    data_dir = land(
        dim_geo=list(map(make_geography, states)),
        survey_responses=[
            make_survey_response(state, trust) for state, (trust, _) in states.items()
        ],
        census_history=[
            make_census_history_row(state, 2022, median_household_income=income)
            for state, (_, income) in states.items()
        ],
        gdp_history=[],
        rpp_history=[],
    )
    correlations = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            analysis.trust_indicator_correlation(spark, data_dir)
        )
    }
    assert correlations["state", "employment_rate"] == (5, None, None)
    assert (
        correlations["county", "employment_rate"]
        == correlations["state", "gdp_at_rpp"]
        == (0, None, None)
    )

    data_dir = land(
        rpp_history=[
            make_regional_history_row(1000 * state, 2022, 100) for state in states
        ]
    )
    correlations = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            analysis.trust_indicator_correlation(spark, data_dir)
        )
    }
    expected = (4, approx(60 / sqrt(9 * 500)), approx(4.5 / sqrt(4.5 * 5)))
    assert correlations["state", "median_household_income_at_rpp"] == expected


def test_association_with_empty_contingency_table_cell(spark, land):
    # Observed counts are 3, 1 / 0, 4; expected counts under independence are 1.5, 2.5 / 1.5, 2.5.
    answers = [(1, 1)] * 3 + [(1, 5)] + [(2, 5)] * 4 + [(-9, 1)]
    rows = [
        make_survey_response(trust=trust, **{SEX: sex, PARTY: 4})
        for sex, trust in answers
    ]
    assert collect_sorted_rows(
        analysis.trust_item_association(spark, land(survey_responses=rows))
    ) == [
        (2020, PARTY, 9, 0, None, None),
        (2020, SEX, 8, 1, approx(4.8), approx(sqrt(0.6))),
    ]


def test_gdp_growth_uses_exact_year_offsets_and_running_peak(spark, land):
    gdp_by_year = {2015: 1, 2016: 64, 2018: 0, 2019: 16, 2020: 32}
    data_dir = land(
        gdp_history=[
            make_regional_history_row(1, *observation)
            for observation in gdp_by_year.items()
        ]
    )
    assert collect_sorted_rows(analysis.gdp_growth(spark, data_dir)) == [
        (1, 2015, 1, None, None, 1),
        (1, 2016, 64, 63, None, 1),
        (1, 2019, 16, None, None, 0.25),
        (1, 2020, 32, 1, approx(1), 0.5),
    ]


def test_price_index_gaps_are_interpolated_and_last_value_is_forward_filled(
    spark, land
):
    rpp_by_year = {2018: None, 2019: 90, 2020: 0, 2022: 96}
    data_dir = land(
        rpp_history=[
            make_regional_history_row(1, *observation)
            for observation in rpp_by_year.items()
        ]
    )
    assert collect_sorted_rows(analysis.fill_price_index_gaps(spark, data_dir)) == [
        (1, 2019, 90, "observed", 2019),
        (1, 2020, approx(92), "interpolated", 2019),
        (1, 2021, approx(94), "interpolated", 2019),
        (1, 2022, 96, "observed", 2022),
        (1, 2023, 96, "carried", 2022),
        (1, 2024, 96, "carried", 2022),
    ]


def test_join_coverage_audit_reports_unmatched_keys_and_missing_facts(spark, land):
    data_dir = land(
        dim_geo=[
            make_geography(1),
            make_geography(2, "county"),
            make_geography(3, geo_fips=None),
        ],
        gdp_history=[
            make_regional_history_row(1000, 2022, None),
            make_regional_history_row(0, 2022, 5),
        ],
        rpp_history=[],
        census_history=[make_census_history_row(geo_id, 2021) for geo_id in (1, 2)],
        survey_responses=[
            make_survey_response(1),
            make_survey_response(86),
            make_survey_response(None),
            make_survey_response(3, trust=-9),
        ],
    )
    assert collect_sorted_rows(quality.join_coverage_audit(spark, data_dir)) == [
        ("census", 2021, 3, "no_fact"),
        ("gdp", 2022, 0, "no_geography"),
        ("gdp", 2022, 2000, "no_fact"),
        ("survey", 2020, 3, "no_fact"),
        ("survey", 2020, 86, "no_geography"),
    ]


def test_payload_health_assigns_first_matching_outcome(spark, land):
    bodies = [
        None,
        " \n",
        "<p>é</p>",
        '{"BEAAPI": ',
        UNPUBLISHED_BODY,
        [],
        [make_regional_record(1), make_regional_record(2)],
    ]
    data_dir = land(
        regional_payloads=[
            make_regional_payload(*id_and_body) for id_and_body in enumerate(bodies)
        ],
        census_payloads=[
            make_census_payload(1, [make_census_cells(1)], http_status=None),
            make_census_payload(2, []),
        ],
    )
    health_df = quality.payload_health(spark, data_dir)
    assert collect_sorted_rows(
        health_df, "source", "outcome", "payloads", "records", "bad_status"
    ) == [
        ("census", "empty", 1, 0, 0),
        ("census", "ok", 1, 1, 1),
        ("gdp", "empty", 1, 0, 0),
        ("gdp", "no_body", 2, 0, 0),
        ("gdp", "no_data", 1, 0, 0),
        ("gdp", "not_json", 2, 0, 0),
        ("gdp", "ok", 1, 2, 0),
    ]
    bytes_by_outcome = dict(collect_sorted_rows(health_df, "outcome", "body_bytes"))
    assert (bytes_by_outcome["no_body"], bytes_by_outcome["not_json"]) == (2, 9 + 11)
