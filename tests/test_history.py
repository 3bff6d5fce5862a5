"""Tests that jobs updating the history tables are idempotent and resume after interruption."""

from decimal import Decimal

import pytest

from civicmart import plans
from civicmart.plans import history
from civicmart.storage.warehouse import Warehouse
from tests.building import (
    at,
    make_regional_record,
    make_regional_payload,
    make_regional_history_row,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows


def test_interrupted_replay_resumes_from_first_uncommitted_run(
    spark, awkward_dir, warehouse_dir, monkeypatch
):
    attempted_runs = []
    original_replayed_rows = history.replayed_rows

    def fail_on_second_call(payloads_df):
        attempted_runs.append(payloads_df.select("run_at").first())
        if len(attempted_runs) == 2:
            raise InterruptedError
        return original_replayed_rows(payloads_df)

    monkeypatch.setattr(history, "replayed_rows", fail_on_second_call)
    with pytest.raises(InterruptedError):
        plans.replay_scheduled_runs(
            spark, awkward_dir, warehouse_dir, runs_per_commit=1
        )
    result_df = plans.replay_scheduled_runs(
        spark, awkward_dir, warehouse_dir, runs_per_commit=1
    )
    plans.replay_scheduled_runs(spark, awkward_dir, warehouse_dir)

    first_run, second_run, third_run = sorted(set(attempted_runs))
    assert attempted_runs == [first_run, second_run, second_run, third_run]
    assert_matches_sql(result_df, "replay_scheduled_runs", awkward_dir)


def test_backfill_rejects_records_without_keys_and_is_idempotent(
    spark, land, warehouse_dir
):
    records = [
        make_regional_record(1, 5, 2020),
        make_regional_record(1, "(NA)", 2021),
        make_regional_record("unknown"),
    ]
    data_dir = land(
        gdp_history=[make_regional_history_row(1, 2020, 4)],
        regional_payloads=[make_regional_payload(8, records)],
    )
    job_args = (spark, data_dir, warehouse_dir)
    first_run_df, second_run_df = (
        plans.backfill_regional_history(*job_args) for _ in range(2)
    )

    columns = ("timeperiod", "datavalue", "added")
    assert collect_sorted_rows(first_run_df, *columns) == [
        (2020, 4, False),
        (2021, None, True),
    ]
    assert collect_sorted_rows(second_run_df, *columns) == [
        (2020, 4, False),
        (2021, None, False),
    ]
    rejects_df = Warehouse(*job_args).read("gdp_record_rejects")
    assert collect_sorted_rows(rejects_df, "payload_id", "record_no", "reason") == [
        (8, 3, "no_key")
    ]


def test_upsert_applies_only_newer_changed_revisions_and_is_idempotent(
    spark, land, warehouse_dir
):
    data_dir = land(
        gdp_history=[
            make_regional_history_row(geo_fips, 2024, 4) for geo_fips in (1, 2, 3)
        ],
        regional_payloads=[
            make_regional_payload(
                1,
                [
                    make_regional_record(1, "4.5", GeoName=None),
                    make_regional_record(2, "4.00"),
                    make_regional_record(4, 7),
                ],
            ),
            make_regional_payload(
                2,
                [make_regional_record(1, 9), make_regional_record(3, 9)],
                fetched_at=at("2024-01-01"),
            ),
        ],
    )
    job_args = (spark, data_dir, warehouse_dir)
    first_run_df, second_run_df = (
        plans.upsert_regional_revisions(*job_args) for _ in range(2)
    )

    assert collect_sorted_rows(first_run_df, "geofips", "datavalue", "action") == [
        (1, Decimal("4.5"), "updated"),
        (2, 4, "kept"),
        (3, 4, "kept"),
        (4, 7, "inserted"),
    ]
    assert_same_rows(
        second_run_df, first_run_df.replace(["updated", "inserted"], "kept", "action")
    )
    history_df = Warehouse(*job_args).read("gdp_history")
    assert collect_sorted_rows(history_df, "geofips", "code", "geoname")[0] == (
        1,
        "NEW",
        "Stored place",
    )
