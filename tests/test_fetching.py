"""Tests for fetching from a file-based API mirror and a mocked HTTP service."""

import io
import json
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest
from pyspark.sql import functions as F
from civicmart.defaults import RUN_TIME
from civicmart.plans.acquisition import fetch_pages
from civicmart.sources import fetching
from civicmart.storage.warehouse import Warehouse
from tests.building import (
    CENSUS_HEADER,
    UNPUBLISHED_BODY,
    make_census_cells,
    make_regional_body,
    make_geography,
    make_regional_record,
    make_regional_payload,
    make_survey_response,
    make_survey_csv,
    make_survey_file,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def write_mirror(mirror_dir: Path, files: dict[str, str]) -> str:
    for name, body in files.items():
        (mirror_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (mirror_dir / name).write_text(body)
    return mirror_dir.as_uri()


@pytest.fixture
def apis(tmp_path: Path) -> dict:
    """Return fetch options pointing to a local mirror with a few synthetic responses."""

    def build_regional_url(table: str, year: int, area: str) -> str:
        query = (
            f"TableName={table}&LineCode=1&Year={year}&GeoFips={area}&ResultFormat=json"
        )
        return f"regional?method=GetData&datasetname=Regional&{query}"

    def build_census_url(variables: list[str], year: int, area: str) -> str:
        return f"census/{year}/acs/acs1/profile?get={','.join(variables)}&for={area}"

    county_rows = [
        ["B", "NAME", "county", "A", "C"],
        ["1.5", "One", "101", "2", "3"],
        ["-9", "Two", "102"],
    ]
    responses = {
        build_regional_url("GDP", 2024, "STATE"): make_regional_body(
            [make_regional_record(1000, 5)]
        ),
        build_regional_url("SARPP", 2022, "STATE"): make_regional_body(
            [make_regional_record(1000, 90, 2022)]
        ),
        build_regional_url("JOBS", 2023, "COUNTY:6"): make_regional_body(
            [make_regional_record(6001, 8), make_regional_record(1000, 9)]
        ),
        build_census_url(CENSUS_HEADER[:-1], 2023, "state:*"): json.dumps(
            [CENSUS_HEADER, make_census_cells(1)]
        ),
        build_census_url(["NAME", "A", "B"], 2021, "county:*&in=state:6"): json.dumps(
            county_rows
        ),
    }
    base_url = write_mirror(
        tmp_path / "service",
        {fetching.get_mirror_path(url): body for url, body in responses.items()},
    )
    endpoints = {
        "regional_api": f"{base_url}/regional",
        "census_api": f"{base_url}/census",
    }
    return {**endpoints, "connections": 2, "pause_seconds": 0}


def test_fetch_falls_back_to_earlier_years_and_rerun_sends_no_requests(
    spark, tmp_path, warehouse_dir
):
    valid_body = make_regional_body([])
    files = {
        "1-2024": valid_body,
        "1-2023": valid_body,
        "2-2024": UNPUBLISHED_BODY,
        "2-2022": valid_body,
    }
    base_url = write_mirror(tmp_path / "service", {**files, "3-2018": valid_body})
    url = F.format_string(f"{base_url}/%d-%d", "page_id", "request_year")
    pages_df = spark.range(1, 4).selectExpr("'gdp' AS source", "id AS page_id")
    warehouse = Warehouse(spark, str(tmp_path), warehouse_dir)

    attempts_df = fetch_pages(warehouse, pages_df, url, RUN_TIME, connections=2)
    assert collect_sorted_rows(
        attempts_df, "page_id", "attempt", "succeeded", "body"
    ) == [
        (1, 1, True, valid_body),
        (2, 1, False, UNPUBLISHED_BODY),
        (2, 2, False, None),
        (2, 3, True, valid_body),
        *((3, attempt, False, None) for attempt in range(1, 7)),
    ]
    write_mirror(tmp_path / "service", {"3-2024": valid_body})
    assert_same_rows(fetch_pages(warehouse, pages_df, url, RUN_TIME), attempts_df)


def test_access_key_is_added_only_for_matching_source_over_https():
    # This is a dummy key, not a real credential.
    env = {"CIVICMART_CENSUS_KEY": "made up"}
    https_url = "https://census.example/data?get=NAME"
    http_url = "http://census.example/data?get=NAME"
    assert (
        fetching.with_access_key(https_url, "census", env) == f"{https_url}&key=made+up"
    )
    assert fetching.with_access_key(https_url, "gdp", env) == https_url
    assert fetching.with_access_key(http_url, "census", env) == http_url


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (addinfourl(io.BytesIO(b"[[]]"), {}, "", 200), (200, "[[]]", None)),
        (HTTPError("", 503, "Busy", {}, io.BytesIO(b"<html>")), (503, "<html>", None)),
        (URLError("a message that repeats the address"), (None, None, "URLError")),
        (TimeoutError(), (None, None, "TimeoutError")),
    ],
)
def test_send_request_returns_responses_and_errors_without_raising(
    monkeypatch, outcome, expected
):
    def fake_urlopen(url, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(fetching, "urlopen", fake_urlopen)
    assert (
        fetching.send_request("https://census.example/data", timeout_seconds=1)
        == expected
    )
