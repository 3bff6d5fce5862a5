"""Evaluate models without a fixed expected output using holdout data and simulated ground truth."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from civicmart import models
from civicmart.codebook import EDUCATION, INCOME_BAND, PARTY, TRUST
from civicmart.functions.survey import is_eligible
from civicmart.models import classifier
from civicmart.models.clustering import k_means
from civicmart.models.features import ECONOMIC_FEATURES, county_features
from civicmart.models.imputation import impute
from civicmart.models.multilevel import estimate_counties
from civicmart.sql_definitions import expand_references
from civicmart.storage.warehouse import Warehouse
from tests.building import make_survey_response
from tests.comparing import (
    assert_same_rows,
    read_eligible_rows,
    read_pandas,
    collect_sorted_rows,
)

HONESTY_ITEM = "v201236"

COUNTY_POINTS_SQL = """
    SELECT
        geo_id, ln(gdp_value::DOUBLE / total_population), ln(median_household_income),
        rpp_value::DOUBLE, civ_employed / civ_labor_force_total
    FROM {{latest_metrics}}
    WHERE geo_level = 'county' AND COLUMNS('_value$|^civ_|income$|^total_') > 0
    ORDER BY geo_id
"""


def area_under_curve(scores, labels):
    ranks = pd.Series(np.asarray(scores)).rank()[np.asarray(labels)]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(scores) - len(ranks))


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_classifier_beats_single_item_and_base_rate_on_holdout_wave(spark, medium_dir):
    scored = models.trust_classifier(spark, medium_dir).toPandas()
    eligible = read_eligible_rows(medium_dir)
    holdout = eligible.query("wave == 2024")
    training = eligible.query("wave < 2024")
    honesty = holdout[HONESTY_ITEM].where(holdout[HONESTY_ITEM].between(1, 5), 3)
    item_auc = area_under_curve(honesty, holdout[TRUST] <= 2)

    assert sorted(scored.case_id) == sorted(holdout.case_id)
    assert area_under_curve(scored.probability, scored.trusting) > max(
        item_auc, 1 - item_auc
    )
    baseline_loss = log_loss((training[TRUST] <= 2).mean(), scored.trusting)
    assert log_loss(scored.probability, scored.trusting) < 0.8 * baseline_loss
    by_quintile = scored.groupby(pd.qcut(scored.probability, 5), observed=True)
    assert_allclose(
        by_quintile.probability.mean(), by_quintile.trusting.mean(), atol=0.06
    )


def test_saved_model_is_trained_only_on_earlier_waves(
    spark, awkward_dir, warehouse_dir
):
    models.trust_classifier(spark, awkward_dir, warehouse_dir)
    warehouse = Warehouse(spark, awkward_dir, warehouse_dir)
    training_df = (
        warehouse.read("survey_responses").where(is_eligible()).where("wave < 2024")
    )
    saved_model = classifier.load_model(warehouse.table("trust_model"))
    assert saved_model == classifier.train(training_df.repartition(7))


@pytest.mark.parametrize(
    "answers", [[], [1] * 50, [1, 5] * 500], ids=["none", "alike", "apart"]
)
def test_probabilities_stay_in_unit_interval_with_degenerate_training_data(
    spark, land, answers
):
    rows = [
        make_survey_response(trust=code, **{HONESTY_ITEM: code}) for code in answers
    ]
    holdout = [
        make_survey_response(wave=2024, **{HONESTY_ITEM: code})
        for code in (1, 99, None)
    ]
    scored = models.trust_classifier(
        spark, land(survey_responses=rows + holdout)
    ).toPandas()
    assert list(scored.probability.between(0, 1, inclusive="neither")) == [True] * 3


def test_imputed_bands_beat_median_baseline_on_holdout(spark, medium_dir):
    result = models.impute_income_band(spark, medium_dir).toPandas()
    reported = result.dropna(subset="reported_band")
    holdout = reported[reported.held_out]
    training = reported[~reported.held_out]

    mae = (holdout.predicted_band - holdout.reported_band).abs().mean()
    assert (
        mae
        < 0.9 * (training.reported_band.median() - holdout.reported_band).abs().mean()
    )
    assert result.filled_band.equals(
        result.reported_band.fillna(result.predicted_band).astype("int32")
    )


def test_imputation_covers_every_row_without_holdout_leakage(spark, awkward_dir):
    survey_df = Warehouse(spark, awkward_dir).read("survey_responses")
    modified_band = F.when(F.col("case_id") % 5 == 0, 22).otherwise(F.col(INCOME_BAND))
    modified_df = survey_df.withColumn(INCOME_BAND, modified_band)
    predicted_df = impute(survey_df).select("case_id", "wave", "predicted_band")

    assert (
        predicted_df.where("predicted_band BETWEEN 1 AND 22").count()
        == survey_df.count()
    )
    assert_same_rows(impute(modified_df).select(predicted_df.columns), predicted_df)


def test_single_observed_band_is_used_for_all_rows(frame):
    rows = [make_survey_response(**{INCOME_BAND: band}) for band in (7, 7, -9, None)]
    assert (
        collect_sorted_rows(impute(frame("survey_responses", rows)), "filled_band")
        == [(7,)] * 4
    )


def best_kmeans_cost(points, num_clusters):
    """Return the lowest within-cluster sum of squares over random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(200):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(25):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clusters_are_independent_of_partitioning(spark):
    coordinates = np.random.default_rng(4).standard_t(3, size=(2_000, 2))
    points_df = spark.createDataFrame(
        pd.DataFrame(coordinates, columns=["x", "y"]).reset_index()
    )
    first_df, second_df = (
        k_means(points_df.repartition(n), "index", ["x", "y"], 5) for n in (1, 7)
    )
    assert_same_rows(first_df, second_df)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], []),
        ([0.1, 0.1, 0.1, -1.0], [1, 1, 1, 2]),
        ([0.0, 1e-6, 1e-6, 1e-2, 3.0], [1, 1, 1, 2, 3]),
    ],
    ids=["no points", "two distinct points", "distinct points in one grid cell"],
)
def test_k_means_returns_fewer_clusters_only_with_fewer_distinct_points(
    spark, values, expected
):
    points_df = spark.createDataFrame(list(enumerate(values)), "key int, x double")
    assert collect_sorted_rows(
        k_means(points_df, "key", ["x"], 3), "key", "cluster"
    ) == list(enumerate(expected))


def test_county_estimates_recover_simulated_ground_truth(spark, frame):
    rng = np.random.default_rng(5)
    num_states = 20
    num_counties = 800
    counties = pd.DataFrame(
        rng.normal(size=(num_counties, 4)), columns=ECONOMIC_FEATURES
    )
    counties = counties.assign(
        geo_id=range(num_counties), state_id=rng.integers(num_states, size=num_counties)
    )
    base_prob = (
        0.05 * counties.log_income + rng.normal(0, 0.05, num_states)[counties.state_id]
    )
    base_prob += 0.4 + rng.normal(0, 0.04, num_counties)
    party_prob = rng.uniform(0.3, 0.7, num_counties)
    true_means = 1 + 4 * (base_prob + 0.03 * 6 * party_prob)

    county_ids = np.repeat(
        counties.geo_id, rng.choice([0, 0, 1, 3, 10, 40], num_counties)
    )
    parties = rng.binomial(6, party_prob[county_ids])
    answers = 1 + rng.binomial(4, base_prob[county_ids] + 0.03 * parties)
    rows = [
        make_survey_response(trust=answer, county_id=county_id, **{PARTY: 1 + party})
        for county_id, party, answer in zip(county_ids, parties, answers, strict=True)
    ]
    result = estimate_counties(
        frame("survey_responses", rows),
        spark.createDataFrame(counties),
        list(range(num_states)),
    )
    result = result.toPandas().set_index("geo_id").assign(truth=true_means)

    def rmse(estimates):
        return np.sqrt(((estimates - result.truth) ** 2).mean())

    sampled = result.query("respondents > 0")
    unsampled = result.query("respondents == 0")
    assert len(result) == num_counties
    assert rmse(sampled.estimate) < 0.5 * rmse(sampled.raw_mean)
    assert rmse(unsampled.estimate) < 0.7 * true_means.std()
    assert unsampled.std_error.mean() > sampled.std_error.mean()
    for subset in (sampled, unsampled):
        assert 0.91 < subset.truth.between(subset.ci_low, subset.ci_high).mean() < 0.99


def test_county_estimates_beat_mean_baselines_on_holdout(spark, medium_dir):
    warehouse = Warehouse(spark, medium_dir)
    result = estimate_counties(
        warehouse.read("survey_responses").where("wave = 2020 AND case_id % 2 = 0"),
        county_features(warehouse.read("dim_geo"), warehouse.histories()),
        sorted(read_pandas(medium_dir, "dim_state").state_id),
    ).toPandas()
    holdout = read_eligible_rows(medium_dir).query("wave == 2020 and case_id % 2 == 1")
    scored = holdout.merge(result, left_on="county_id", right_on="geo_id")

    def mse(estimates):
        return ((scored[TRUST] - estimates) ** 2).mean()

    overall_mean = scored[TRUST].mean()
    assert mse(scored.estimate) < min(
        mse(overall_mean), mse(scored.raw_mean.fillna(overall_mean))
    )


@pytest.mark.parametrize("wave", [2020, 1990], ids=["awkward answers", "no answers"])
@pytest.mark.parametrize(
    "job", [models.county_trust_multilevel, models.county_trust_poststratified]
)
def test_every_county_has_a_confidence_interval(spark, awkward_dir, wave, job):
    result = job(spark, awkward_dir, wave=wave).toPandas()
    counties = read_pandas(awkward_dir, "dim_geo").query("geo_level == 'county'")
    assert sorted(result.geo_id) == sorted(counties.geo_id)
    assert result.eval("1 <= ci_low < estimate < ci_high <= 5").all()
    assert result.raw_mean.isna().equals(result.respondents == 0)


def test_county_std_error_is_stable_when_adding_one_respondent(spark, frame):
    county = pd.DataFrame(
        {"geo_id": [1], "state_id": 1, **dict.fromkeys(ECONOMIC_FEATURES, 1.0)}
    )
    rows = [make_survey_response(trust=1 + i % 5, county_id=1) for i in range(13)]

    def compute_std_error(sample_size):
        survey_df = frame("survey_responses", rows[:sample_size])
        return (
            estimate_counties(survey_df, spark.createDataFrame(county), [1])
            .first()
            .std_error
        )

    assert compute_std_error(12) == pytest.approx(compute_std_error(11), rel=0.15)


def test_poststratification_corrects_for_oversampled_graduates(spark, frame):
    # Mean trust is 2 for graduates and 4 for others. Graduates are 80% of the sample but 20% of adults.
    respondents = [(5, 1), (5, 3)] * 16 + [(1, 3), (1, 5)] * 4
    rows = [
        make_survey_response(trust=t, county_id=c, **{EDUCATION: e})
        for c in range(12)
        for e, t in respondents
    ]
    cell_counts = {1: 800, 3: -999_999_999, 4: None, 5: 200}
    adults = [
        {"geo_id": c, "education": e, "adults": n}
        for c in (0, 12)
        for e, n in cell_counts.items()
    ]
    counties = pd.DataFrame(
        {"geo_id": range(13), "state_id": 1, **dict.fromkeys(ECONOMIC_FEATURES, 1.0)}
    )
    result_df = estimate_counties(
        frame("survey_responses", rows),
        spark.createDataFrame(counties),
        [1],
        frame("county_adults", adults),
    )
    estimates = result_df.toPandas().set_index("geo_id").estimate
    assert estimates[[0, 12, 1]].values == pytest.approx([3.6, 3.6, 2.4], abs=0.05)
