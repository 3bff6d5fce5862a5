"""Compare jobs without a SQL definition to brute-force pandas on edge-case and sample data."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from civicmart import analysis, models, quality
from civicmart.analysis.trust import compute_weighted_estimates
from civicmart.codebook import (
    AGE,
    EDUCATION,
    HOME_STATE,
    INCOME_BAND,
    ITEMS,
    PARTY,
    SCALES,
    SEX,
    TRUST,
)
from civicmart.models.raking import AGE_SHARES, SEX_SHARES, rake
from civicmart.models.regression import regress_trust
from civicmart.models.shrinkage import shrink_county_means
from civicmart.storage.warehouse import Warehouse
from tests.building import make_survey_response, make_census_history_row
from tests.comparing import (
    assert_same_rows,
    read_credible_rows,
    read_eligible_rows,
    read_pandas,
    collect_sorted_rows,
)


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_item_answers(data_dir):
    codes = read_credible_rows(data_dir)[sorted(ITEMS)].astype(float)
    return codes.where((codes >= 1) & (codes <= 99))


def test_item_correlations(spark, data_dir):
    answers = read_item_answers(data_dir)
    is_answered = answers.notna().astype(int)
    result = analysis.survey_item_correlations(spark, data_dir).toPandas()
    result = result.set_index(["item_a", "item_b"]).sort_index()

    assert list(result.index) == list(combinations(answers, 2))
    pair_indices = np.triu_indices(len(ITEMS), 1)
    assert_allclose(
        result.respondents, (is_answered.T @ is_answered).to_numpy()[pair_indices]
    )
    assert_allclose(
        result.correlation, answers.corr().to_numpy()[pair_indices], atol=1e-9
    )


def test_zero_variance_items_have_no_correlation_or_loading(spark, land):
    data_dir = land(
        survey_responses=[
            make_survey_response(**{PARTY: code, AGE: 30 - code}) for code in (1, 2)
        ]
    )
    correlations_df = analysis.survey_item_correlations(spark, data_dir)
    assert correlations_df.count() == 3655
    assert collect_sorted_rows(correlations_df.dropna()) == [(PARTY, AGE, 2, -1.0)]
    first_component_df = models.attitude_components(spark, data_dir).where(
        "component = 1"
    )
    assert collect_sorted_rows(
        first_component_df.select("item", F.round("loading", 3))
    ) == [(PARTY, 0.707), (AGE, -0.707)]


def test_attitude_components(spark, data_dir):
    answers = read_item_answers(data_dir)
    z_scores = (
        (answers - answers.mean()) / answers.fillna(answers.mean()).std(ddof=0)
    ).fillna(0)
    _, singular_values, vectors = np.linalg.svd(z_scores, full_matrices=False)
    result = models.attitude_components(spark, data_dir).toPandas().sort_values("item")

    assert sorted(set(result.component)) == [1, 2, 3, 4]
    for number, component in result.groupby("component"):
        vector = vectors[number - 1]
        assert_allclose(
            component.loading, vector * np.sign(max(vector, key=abs)), atol=1e-9
        )
        assert_allclose(
            component.explained_share, singular_values[number - 1] ** 2 / z_scores.size
        )


def test_trust_linear_model(spark, data_dir):
    incomes = read_pandas(data_dir, "census_history").query(
        "median_household_income > 0"
    )
    result = (
        models.trust_linear_model(spark, data_dir)
        .toPandas()
        .set_index(["wave", "term"])
    )
    ranges = {PARTY: (1, 7), AGE: (18, 99), EDUCATION: (1, 5), INCOME_BAND: (1, 22)}
    terms = [
        "intercept",
        "party",
        "age",
        "education",
        "income_band",
        "log_county_income",
    ]

    for wave, rows in read_eligible_rows(data_dir).groupby("wave"):
        incomes_as_of = (
            incomes[incomes.timeperiod <= wave]
            .sort_values("timeperiod")
            .groupby("geo_id")
        )
        predictors = [
            rows[name].where(rows[name].between(*bounds))
            for name, bounds in ranges.items()
        ]
        log_income = np.log(
            rows.county_id.map(incomes_as_of.median_household_income.last())
        )
        complete_cases = (
            pd.concat([*predictors, log_income, rows[TRUST]], axis=1)
            .dropna()
            .to_numpy()
        )
        if len(complete_cases) <= 6:
            assert wave not in result.index
            continue
        x = np.insert(complete_cases[:, :-1], 0, 1, axis=1)
        y = complete_cases[:, -1]
        coefficients, (rss,), *_ = np.linalg.lstsq(x, y)
        std_errors = np.sqrt((np.linalg.pinv(x) ** 2).sum(axis=1) * rss / (len(y) - 6))

        fit = result.loc[wave].loc[terms]
        assert_allclose(fit.coefficient, coefficients, rtol=1e-7)
        assert_allclose(fit.std_error, std_errors, rtol=1e-7)
        assert_allclose(fit.r_squared, 1 - rss / (len(y) * y.var()), rtol=1e-7)
        assert set(fit.respondents) == {len(y)}


def test_regression_skips_waves_without_unique_fit(frame):
    rng = np.random.default_rng(0)

    def make_wave(year, size=40, **overrides):
        ranges = {**SCALES, "county_id": (1, 4)}
        samples = (
            {name: rng.integers(*ranges[name]) for name in ranges} for _ in range(size)
        )
        return [
            make_survey_response(wave=year) | answers | overrides for answers in samples
        ]

    rows = (
        make_wave(1)
        + make_wave(2, size=6)
        + make_wave(3, **{TRUST: 2})
        + make_wave(4, county_id=1)
    )
    census = [
        make_census_history_row(county, 0, (1, 1, 1, 20_000 * county, 1, 1))
        for county in (1, 2, 3)
    ]
    fit_df = regress_trust(
        frame("survey_responses", rows), frame("census_history", census)
    )
    assert collect_sorted_rows(fit_df, "wave") == [(1,)] * 6


def test_gdp_trend_forecast(spark, data_dir):
    history = read_pandas(data_dir, "gdp_history").query("datavalue > 0")
    expected = []
    for geofips, rows in history.groupby("geofips"):
        if len(rows) >= 3:
            year_offsets = rows.timeperiod - 2025
            log_gdp = np.log(rows.datavalue)
            coefficients, (rss,), *_ = np.polyfit(year_offsets, log_gdp, 1, full=True)
            residual_std_error = np.sqrt(rss / (len(rows) - 2))
            expected.append(
                [geofips, len(rows), *np.exp([*coefficients, residual_std_error])]
            )
    assert_allclose(
        collect_sorted_rows(models.gdp_trend_forecast(spark, data_dir)),
        expected,
        rtol=1e-9,
    )


def test_shrinkage_uses_maximum_likelihood_variances(frame):
    rng = np.random.default_rng(1)
    rows = [
        make_survey_response(
            county % 3,
            int(np.clip(round(rng.normal(true_mean, 1)), 1, 5)),
            county_id=county,
        )
        for county, true_mean in enumerate(rng.normal(3, 0.6, 60))
        for _ in range(rng.integers(1, 15))
    ]
    invalid_rows = [
        make_survey_response(None, county_id=1),
        make_survey_response(county_id=None),
        make_survey_response(1, -9, county_id=1),
    ]
    result = (
        shrink_county_means(frame("survey_responses", rows + invalid_rows))
        .toPandas()
        .sort_values("county_id")
    )

    answers = pd.DataFrame(rows)
    residuals = answers[TRUST] - answers.groupby(HOME_STATE)[TRUST].transform("mean")
    sizes = residuals.groupby(answers.county_id).size()
    means = residuals.groupby(answers.county_id).mean()
    effect_var = noise_var = 1.0
    for _ in range(500):
        reliability = sizes * effect_var / (sizes * effect_var + noise_var)
        effects = reliability * means
        posterior_var = (1 - reliability) * effect_var
        effect_var = (effects**2 + posterior_var).mean()
        noise_var = (
            (residuals - answers.county_id.map(effects)) ** 2
            + answers.county_id.map(posterior_var)
        ).mean()
    assert list(result.respondents) == list(sizes)
    assert_allclose(result.shrunk_mean - result.state_mean, effects, atol=1e-9)


@pytest.mark.parametrize(
    ("answers", "expected"),
    [([(1, 1), (5, 5)], [1.0, 5.0]), ([(1, 5), (2, 5)], [3.25, 3.25])],
    ids=["no noise", "only noise"],
)
def test_shrinkage_reduces_to_no_pooling_or_complete_pooling(
    spark, land, answers, expected
):
    rows = [
        make_survey_response(1, code, county_id=i)
        for i, pair in enumerate(answers)
        for code in pair
    ]
    result_df = models.county_trust_shrinkage(spark, land(survey_responses=rows))
    assert collect_sorted_rows(result_df, "county_id", "shrunk_mean") == list(
        enumerate(expected)
    )


def rake_row_by_row(rows, state_targets):
    total = state_targets[rows.res_state.unique()].sum()
    targets = {
        "res_state": rows.res_state.map(state_targets),
        "sex": rows.sex.map(SEX_SHARES) * total,
        "age_band": rows.age_band.map(AGE_SHARES) * total,
    }
    weights = rows.sample_weight
    for _ in range(200):
        for column, target in targets.items():
            weights = weights * target / weights.groupby(rows[column]).transform("sum")
    return weights


def test_raked_weights(spark, data_dir, warehouse_dir):
    census = read_pandas(data_dir, "census_history").query(
        "timeperiod == timeperiod.max()"
    )
    targets = (
        census.query("over16_population > 0").set_index("geo_id").over16_population
    )
    rows = read_eligible_rows(data_dir).rename(
        columns={HOME_STATE: "res_state", SEX: "sex"}
    )
    rows = rows.query(
        f"wave == 2020 and 0 < sample_weight < inf and sex in (1, 2) and {AGE} >= 18"
    )
    rows = rows[rows.res_state.isin(targets.index)]
    rows = rows.assign(
        age_band=np.array(list(AGE_SHARES))[np.digitize(rows[AGE], [35, 65])]
    )
    rows = rows.assign(raked=rake_row_by_row(rows, targets))
    cells = rows.groupby(["res_state", "sex", "age_band"])

    result = models.rake_survey_weights(spark, data_dir, warehouse_dir).toPandas()
    result = result.sort_values(["res_state", "sex", "age_band"])
    assert list(result.respondents) == list(cells.size())
    assert_allclose(result.raked_total, cells.raked.sum(), rtol=1e-7)
    assert_allclose(
        result.factor, cells.raked.sum() / cells.sample_weight.sum(), rtol=1e-7
    )
    assert Warehouse(spark, data_dir, warehouse_dir).read(
        "raked_weights"
    ).count() == len(rows)


def test_raked_weights_are_independent_of_partitioning(spark, awkward_dir):
    survey_df = Warehouse(spark, awkward_dir).read("survey_responses")
    targets_df = spark.range(1, 7).selectExpr("id AS res_state", "id * 1000 AS target")
    assert_same_rows(
        rake(survey_df.repartition(7), targets_df), rake(survey_df, targets_df)
    )


def test_raked_weights_stay_finite_with_infeasible_targets(spark, frame):
    respondents = [(1, 1, 20), (1, 2, 20), (2, 1, 70), (2, 2, 70)]
    rows = [
        make_survey_response(state, **{SEX: sex, AGE: age})
        for state, sex, age in respondents
    ]
    targets = {1: 10_000_000, 2: 100}
    raked = rake(
        frame("survey_responses", rows),
        spark.createDataFrame(targets.items(), "res_state bigint, target int"),
    ).toPandas()
    assert_allclose(
        raked.raked_weight, rake_row_by_row(raked, pd.Series(targets)), rtol=1e-7
    )


def test_bootstrap_intervals(spark, data_dir):
    intervals_df = models.trust_bootstrap_intervals(spark, data_dir)
    result = intervals_df.toPandas().sort_values(["wave", "res_state"])
    groups = read_eligible_rows(data_dir).groupby(["wave", HOME_STATE], dropna=False)[
        TRUST
    ]

    assert (result.respondents >= 100).any()
    for row, (_, answers) in zip(result.itertuples(), groups, strict=True):
        assert (row.respondents, row.mean_trust) == (
            len(answers),
            pytest.approx(answers.mean()),
        )
        assert (
            answers.min()
            <= row.ci_low
            <= row.mean_trust
            <= row.ci_high
            <= answers.max()
        )
        if len(answers) >= 100:
            std_error = answers.std(ddof=0) / np.sqrt(len(answers))
            margins = [row.mean_trust - row.ci_low, row.ci_high - row.mean_trust]
            assert_allclose(margins, 1.96 * std_error, atol=0.5 * std_error)
    assert_same_rows(models.trust_bootstrap_intervals(spark, data_dir), intervals_df)


@pytest.mark.parametrize("scale", [1e-250, 2.0**100, 1e250])
def test_weighted_estimates_are_invariant_to_weight_scale(spark, awkward_dir, scale):
    survey_df = Warehouse(spark, awkward_dir).read("survey_responses")
    scaled_df = survey_df.withColumn("sample_weight", F.col("sample_weight") * scale)
    assert_same_rows(
        compute_weighted_estimates(scaled_df), compute_weighted_estimates(survey_df)
    )


def test_income_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    counties = read_pandas(data_dir, "dim_geo").query(
        "geo_level == 'county' and state_id.notna()"
    )
    rows = read_pandas(data_dir, "census_history").query("median_household_income > 0")
    rows = rows.merge(counties)
    rollup_rows = pd.concat([rows, rows.assign(state_id=np.nan)])
    groups = rollup_rows.groupby(
        ["timeperiod", "state_id"], dropna=False
    ).median_household_income
    result = analysis.approx_income_quantiles(spark, data_dir).toPandas()
    result = result.sort_values(["timeperiod", "state_id"])

    for row, (_, incomes) in zip(result.itertuples(), groups, strict=True):
        assert row.counties == len(incomes)
        for quantile, estimate in {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}.items():
            ranks = np.flatnonzero(np.sort(incomes) == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(incomes)).min() <= 0.01 * len(incomes) + 1
            )


def test_survey_reach_is_within_five_percent(spark, data_dir):
    survey = read_pandas(data_dir, "survey_responses").assign(everyone=True)
    result = quality.approx_survey_reach(spark, data_dir).toPandas()
    result = result.sort_values(["wave", "res_state"])
    grains = {
        "wave_state": ["wave", HOME_STATE],
        "wave": "wave",
        "state": HOME_STATE,
        "all": "everyone",
    }

    for grain, key in grains.items():
        groups = survey.groupby(key, dropna=False)
        grain_rows = result[result.grain == grain]
        assert list(grain_rows.records) == list(groups.size())
        for name, ids in {
            "people": groups.case_id,
            "counties": groups.county_id,
        }.items():
            assert list(grain_rows[name]) == pytest.approx(
                list(ids.nunique()), rel=0.05, abs=2
            )
