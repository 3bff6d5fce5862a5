"""Test the physical plan properties that let jobs scale to large and skewed data."""

import re
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from civicmart import analysis, plans, quality, steps
from civicmart.analysis.context import with_economic_context
from civicmart.codebook import CODED_COLUMNS, ITEMS, TRUST
from civicmart.models.panel import TERMS, fit_fixed_effects, with_model_terms
from civicmart.operators.indicators import Histories, compute_latest_metrics
from civicmart.operators.items import count_item_codes, compute_pair_moments
from civicmart.operators.joins import broadcast_if_small, join_lookup
from civicmart.operators.skew import with_group_aggregates
from civicmart.plans.history import build_figure_versions
from civicmart.sources import census
from civicmart.storage.keyed import read_matching_partitions
from civicmart.storage.table import Table
from civicmart.storage.warehouse import Warehouse
from tests.building import (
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

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and lower the AQE size thresholds to simulate large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )


@pytest.fixture
def rows_shuffled(spark):
    """Return a function that runs an action and sums shuffle write records across its stages."""
    jvm_context = spark._jsc.sc()

    def count_shuffle_records(action):
        job_group = uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "counting shuffled rows")
        try:
            action()
        finally:
            jvm_context.clearJobGroup()
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        store = jvm_context.statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    return count_shuffle_records


def test_skew_join_applies_between_aggregations_on_join_key(
    spark, as_if_large, plan_of
):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    result_df = (
        join_lookup(df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") / F.col("count")))
    )
    result_df.collect()
    assert "SortMergeJoin(skew=true)" in plan_of(result_df)


def test_skewed_county_is_split_across_tasks_without_aqe(
    spark, awkward_dir, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    answer_exprs = [
        f"{code} AS {name}"
        for name, code in make_survey_response().items()
        if name in CODED_COLUMNS
    ]
    survey_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id AS case_id",
        "2020 AS wave",
        "if(id % 3 = 0, 101, -id) AS county_id",
        *answer_exprs,
    )
    warehouse = Warehouse(spark, awkward_dir)
    result_df = with_economic_context(
        survey_df, warehouse.read("dim_geo"), warehouse.histories()
    )
    task_assignments = result_df.withColumn("task", F.spark_partition_id()).toPandas()

    assert task_assignments.case_id.is_unique
    assert task_assignments.geo_id.value_counts().to_dict() == {1: 60_000, 101: 30_000}
    assert task_assignments.task.value_counts().max() < 5_000


def test_skew_join_applies_to_shared_fips_code(
    spark, awkward_dir, as_if_large, plan_of
):
    geo_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id AS geo_id", "if(id % 3 = 0, 1000, id) AS geo_fips"
    )
    result_df = compute_latest_metrics(
        geo_df, Warehouse(spark, awkward_dir).histories()
    )
    assert result_df.toArrow().num_rows == 90_000
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[coalesce\(geo_fips", plan_of(result_df)
    )


def test_summary_is_broadcast_only_when_small(spark, as_if_large, plan_of):
    def join_summary(num_rows):
        return join_lookup(
            spark.range(10), broadcast_if_small(spark.range(num_rows)), ["id"]
        )

    assert "BroadcastHashJoin" in plan_of(join_summary(50))
    assert "SortMergeJoin" in plan_of(join_summary(200_000))


def test_survey_scan_prunes_columns_and_pushes_down_filters(spark, small_dir, plan_of):
    plan = plan_of(steps.group_mean(spark, small_dir), "formatted")
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    (filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert len(columns.split(",")) == 5
    assert "EqualTo(v200005,0)" in filters
    assert "In(v201650" in filters


def test_top_counties_applies_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(analysis.top_counties_per_state(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        steps.project_combined,
        plans.plan_source_requests,
        quality.join_coverage_audit,
        quality.indicators_as_known_at,
        quality.strict_append_check,
        quality.county_state_reconciliation,
        analysis.geography_rollup,
    ],
)
def test_plan_has_no_cartesian_product_forced_broadcast_or_python_udf(
    spark, small_dir, configure, plan_of, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert not re.search(
        "Cartesian|Broadcast|Python|InArrow", plan_of(job(spark, small_dir))
    )


def test_change_report_does_not_broadcast_existing_keys(spark, small_dir, plan_of):
    plan = plan_of(quality.refresh_change_report(spark, small_dir))
    assert set(re.findall(r"(\w+Join) .*timeperiod.*LeftAnti", plan)) == {
        "SortMergeJoin"
    }


def test_append_check_does_not_broadcast_existing_keys(spark, small_dir, plan_of):
    assert "Broadcast" not in plan_of(quality.strict_append_check(spark, small_dir))


def test_rule_check_does_not_broadcast_price_history(spark, small_dir, plan_of):
    assert "Broadcast" not in plan_of(
        quality.indicator_rule_violations(spark, small_dir)
    )


@pytest.mark.parametrize(
    "job", [analysis.top_counties_per_state, analysis.geography_rollup]
)
def test_counties_join_yearly_metrics_without_broadcast(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert set(re.findall(r"(\w+Join) .*geo_(?:id|fips)", plan)) == {"SortMergeJoin"}


def test_payload_json_is_parsed_once_despite_downstream_filters(
    spark, small_dir, plan_of
):
    payloads_df = Warehouse(spark, small_dir).read("census_payloads")
    assert (
        plan_of(census.split(census.validate_payloads(payloads_df)).rows).count(
            "from_json("
        )
        == 1
    )


def test_payloads_are_parsed_without_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(steps.json_path_records(spark, small_dir))


def make_fetched_figures(spark, geofips, second):
    return spark.range(60_000, numPartitions=4).selectExpr(
        "'gdp' AS series",
        f"{geofips} AS geofips",
        "2024 AS timeperiod",
        "CAST(id AS decimal(24,6)) AS datavalue",
        f"timestamp_seconds({second}) AS fetched_at",
        "id AS payload_id",
        "1 AS record_no",
    )


def test_versioning_shuffles_unskewed_figures_once(spark, as_if_large, rows_shuffled):
    figures_df = make_fetched_figures(spark, geofips="id % 20000", second="id")
    assert (
        60_000
        <= rows_shuffled(lambda: build_figure_versions(figures_df).toArrow())
        < 66_000
    )


def test_versioning_splits_hot_key_across_tasks(spark, as_if_large, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    figures_df = make_fetched_figures(
        spark, geofips="if(id % 3 = 0, 0, id)", second="id"
    )
    task_assignments = (
        build_figure_versions(figures_df)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert sorted(task_assignments.query("geofips == 0").version) == list(
        range(1, 20_001)
    )
    assert task_assignments.task.value_counts().max() < 10_000


def test_hot_key_in_one_fetch_is_deduplicated_before_shuffle(
    spark, as_if_large, rows_shuffled
):
    figures_df = make_fetched_figures(spark, geofips="1", second="0")
    assert rows_shuffled(lambda: build_figure_versions(figures_df).toArrow()) < 100


def test_census_data_is_shuffled_once_per_row_not_per_cell(frame, rows_shuffled):
    pages = [
        make_census_payload(page, [*map(make_census_cells, range(2_500))])
        for page in range(4)
    ]
    payloads_df = frame("census_payloads", pages)
    assert (
        2_500
        <= rows_shuffled(lambda: census.extract_variables(payloads_df).toArrow())
        < 11_000
    )


def test_repeated_geography_is_deduplicated_before_shuffle(frame, rows_shuffled):
    pages = [
        make_census_payload(page, [make_census_cells(1)] * 2_500) for page in range(4)
    ]
    payloads_df = frame("census_payloads", pages)
    assert rows_shuffled(lambda: census.extract_variables(payloads_df).toArrow()) < 100


def test_panel_is_shuffled_once_for_respondent_means(spark, configure, rows_shuffled):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    value_exprs = [
        f"rand({10 * i}) AS {name}" for i, name in enumerate([*TERMS, TRUST])
    ]
    panel_df = spark.range(30_000, numPartitions=3).selectExpr(
        "id % 10000 AS case_id",
        "id div 10000 AS wave",
        "id % 10 AS geo_id",
        *value_exprs,
    )
    # Expect one shuffle record per row for the means, plus one per respondent for the distinct count.
    assert (
        30_000 + 10_000 <= rows_shuffled(lambda: fit_fixed_effects(panel_df)) < 41_000
    )


def test_unused_years_are_filtered_before_join_shuffle(frame, configure, rows_shuffled):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    keys = [(geo_id, year) for geo_id in range(100) for year in range(1990, 2020)]
    histories = Histories(
        frame(
            "gdp_history",
            [
                make_regional_history_row(geo_id * 1000, year, 5)
                for geo_id, year in keys
            ],
        ),
        frame(
            "rpp_history",
            [
                make_regional_history_row(geo_id * 1000, year, 99)
                for geo_id, year in keys
            ],
        ),
        frame("census_history", [make_census_history_row(*key) for key in keys]),
    )
    survey_df = frame(
        "survey_responses",
        [make_survey_response(county_id=1, wave=w) for w in (2016, 2020)],
    )
    panel_df = with_model_terms(
        survey_df, frame("dim_geo", [make_geography(1, "county")]), histories
    )
    # All 9,000 rows shuffle once to compute validity ranges; only 2 of 30 years shuffle for the join.
    assert 9_000 <= rows_shuffled(panel_df.collect) < 10_000


def test_group_aggregates_use_skew_join_for_hot_key(spark, as_if_large, plan_of):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    result_df = with_group_aggregates(df, ["key"], {"mean": F.avg("id")})
    assert result_df.toArrow().num_rows == 90_000
    assert "SortMergeJoin(skew=true)" in plan_of(result_df)


def test_read_matching_partitions_prunes_to_batch_years(spark, small_dir, plan_of):
    table = Warehouse(spark, small_dir).take_over("gdp_history")
    batch_df = spark.range(1).select(F.lit(2023).alias("timeperiod"))
    assert re.search(
        r"PartitionFilters: .*2023", plan_of(read_matching_partitions(table, batch_df))
    )


def test_partitioned_write_does_not_sort_mixed_waves(spark, warehouse_dir):
    session = spark.newSession()
    table = Table(session, warehouse_dir, "wave")
    table.replace(session.range(9, numPartitions=1).selectExpr("id", "id % 3 AS wave"))

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert collect_sorted_rows(table.read()) == [(i, i % 3) for i in range(9)]


def test_task_can_write_more_partitions_than_concurrent_writer_limit(
    spark, warehouse_dir
):
    table = Table(spark, warehouse_dir, "wave")
    table.replace(spark.range(90, numPartitions=1).selectExpr("id", "id % 30 AS wave"))
    assert collect_sorted_rows(table.read()) == [(i, i % 30) for i in range(90)]


def test_item_aggregation_codegen_stays_under_jit_limit(
    spark, small_dir, configure, plan_of
):
    configure({"spark.sql.adaptive.enabled": False})
    survey_df = Warehouse(spark, small_dir).read("survey_responses")
    for df in (
        count_item_codes(survey_df, ["wave"], ITEMS),
        compute_pair_moments(survey_df, ITEMS),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
