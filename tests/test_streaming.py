"""Streaming results match batch results regardless of batching, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from civicmart import streaming
from civicmart.errors import ConfigurationError
from civicmart.storage import live_table
from civicmart.storage.table import Table
from civicmart.storage.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.building import (
    at,
    make_census_payload,
    make_geography,
    make_regional_record,
    make_regional_payload,
    make_survey_response,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows

STREAMING_TABLES = ("regional_payloads", "census_payloads", "survey_responses")


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_matches_sql_after_out_of_order_input_and_post_write_crash(
    spark, land, warehouse_dir, monkeypatch, name
):
    job = getattr(streaming, name)
    tables = make_edge_case_tables()
    stream_inputs = {table: tables.pop(table) for table in STREAMING_TABLES}
    for rows in stream_inputs.values():
        Random(3).shuffle(rows)
    batches = [
        {table: rows[start::3] for table, rows in stream_inputs.items()}
        for start in range(3)
    ]
    data_dir = land(**tables, **batches[0])
    job(spark, data_dir, warehouse_dir)

    original_append = Table.append

    def append_then_crash(table, df):
        original_append(table, df)
        raise InterruptedError

    land(**batches[1])
    land(**batches[2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_then_crash)
        job(spark, data_dir, warehouse_dir, files_per_batch=1)

    assert_matches_sql(
        job(spark, data_dir, warehouse_dir, files_per_batch=1), name, data_dir
    )


def test_late_response_clears_its_alert_and_triggers_fallback_alerts(
    spark, land, warehouse_dir
):
    def ingest_and_collect_alerts(*payloads):
        data_dir = land(regional_payloads=list(payloads))
        alerts_df = streaming.stream_fetch_alerts(spark, data_dir, warehouse_dir)
        return collect_sorted_rows(alerts_df, "page_id", "alert")

    failed_payload = make_regional_payload(1, None, page_id=1)
    prior_year_payload = make_regional_payload(2, [], 2023, page_id=2)
    assert ingest_and_collect_alerts(failed_payload, prior_year_payload) == [
        (1, "failed")
    ]
    assert ingest_and_collect_alerts(make_regional_payload(3, [], page_id=1)) == [
        (2, "fell_back")
    ]
    assert ingest_and_collect_alerts(make_regional_payload(4, [], page_id=2)) == []


def test_census_stream_quarantines_invalid_payloads(spark, land, warehouse_dir):
    payloads = [
        make_census_payload(1, [["Too short"]]),
        make_census_payload(2, ""),
        make_census_payload(3, []),
    ]
    data_dir = land(census_history=[], census_payloads=payloads)
    assert streaming.stream_census_load(spark, data_dir, warehouse_dir).count() == 0
    rejects_df = Warehouse(spark, data_dir, warehouse_dir).read("live_census_rejects")
    assert collect_sorted_rows(rejects_df) == [(1, "bad_number"), (2, "no_answer")]


def test_every_geography_has_a_row_before_any_response_arrives(spark, land):
    data_dir = land(
        dim_geo=[make_geography(1)], regional_payloads=[], census_payloads=[]
    )
    assert collect_sorted_rows(streaming.stream_indicator_refresh(spark, data_dir)) == [
        (1, *[None] * 8)
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_missing_stream_input_raises_configuration_error(spark, tmp_path):
    with pytest.raises(ConfigurationError, match="survey_responses"):
        streaming.stream_survey_summary(spark, str(tmp_path))


def test_small_batch_is_written_as_one_file(spark, awkward_dir):
    assert len(streaming.stream_survey_summary(spark, awkward_dir).inputFiles()) == 1


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (streaming.stream_regional_upsert, ["live_regional"]),
        (streaming.stream_indicator_refresh, ["live_figures", "live_indicators"]),
        (streaming.stream_fetch_alerts, ["live_pages", "live_alerts"]),
        (streaming.stream_fieldwork_daily, ["live_interviews", "live_fieldwork"]),
    ],
)
def test_incremental_batch_writes_only_affected_rows(
    spark, land, warehouse_dir, job, tables
):
    def ingest_and_count_stored_rows(geo_ids, id_offset, **extra_tables):
        payloads = [
            make_regional_payload(
                id_offset + n, [make_regional_record(n * 1000)], page_id=id_offset + n
            )
            for n in geo_ids
        ]
        responses = [
            make_survey_response(n, interviewed_at=at("2020-09-01")) for n in geo_ids
        ]
        data_dir = land(
            regional_payloads=payloads, survey_responses=responses, **extra_tables
        )
        job(spark, data_dir, warehouse_dir)
        reader = spark.read.option("recursiveFileLookup", True)
        return [reader.parquet(f"{warehouse_dir}/{name}").count() for name in tables]

    land(
        regional_payloads=[
            make_regional_payload(-page_id, None, page_id=page_id)
            for page_id in range(100, 150)
        ]
    )
    geographies = [make_geography(geo_id) for geo_id in range(50)]
    initial_counts = ingest_and_count_stored_rows(
        range(50), 0, dim_geo=geographies, census_payloads=[]
    )
    assert ingest_and_count_stored_rows(range(3), 100) == [
        count + 3 for count in initial_counts
    ]


def test_indicators_reflect_geography_changes_without_new_responses(
    spark, land, frame, warehouse_dir
):
    payloads = [
        make_regional_payload(
            1, [make_regional_record(1000), make_regional_record(3000)]
        )
    ]
    geographies = [make_geography(1), make_geography(2), make_geography(4)]
    job_args = (
        spark,
        land(dim_geo=geographies, regional_payloads=payloads, census_payloads=[]),
        warehouse_dir,
    )
    streaming.stream_indicator_refresh(*job_args)
    updated_geographies = [
        make_geography(2, geo_fips=1000),
        make_geography(3),
        make_geography(4),
    ]
    Warehouse(*job_args).rebuild("dim_geo", frame("dim_geo", updated_geographies))
    actual = collect_sorted_rows(
        streaming.stream_indicator_refresh(*job_args), "geo_id", "gdp_timeperiod"
    )
    assert actual == [(2, 2024), (3, 2024), (4, None)]


def test_live_table_keeps_latest_rows_across_compactions(
    spark, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(live_table, "COMPACT_AFTER", 2)
    table = live_table.LiveTable(Table(spark, warehouse_dir), ["key"])
    expected = {}
    for step, (key, deleted_key) in enumerate(
        [(1, 9), (None, 9), (1, 9), (2, 1), (None, 9), (1, 2)]
    ):
        updates_df = spark.range(1).selectExpr(
            f"int({key or 'NULL'}) AS key", f"{step} AS step"
        )
        table.create_if_absent(updates_df.schema)
        table.put(updates_df, removed=updates_df.selectExpr(f"{deleted_key} AS key"))
        expected[key] = step
        expected.pop(deleted_key, None)
        assert dict(collect_sorted_rows(table.read())) == expected
    assert len(table.read().inputFiles()) <= 4


def test_stream_with_trigger_interval_processes_new_files_until_stopped(spark, land):
    data_dir = land(survey_responses=[make_survey_response()])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_survey_summary, spark, data_dir, interval="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            land(survey_responses=[make_survey_response(), make_survey_response()])
            # The first call may return based on a directory listing that began before the write.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "respondents") == [(3,)]
