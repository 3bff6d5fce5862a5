"""Builders for test input rows. All names, figures and survey responses are synthetic."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicmart.codebook import CONCERN, HEADER_NAMES, HOME_STATE, SERIOUSNESS, TRUST
from civicmart.defaults import RUN_TIME
from civicmart.schemas import CENSUS_MEASURES, CENSUS_VARIABLES, INPUT_SCHEMAS

UNPUBLISHED_BODY = '{"BEAAPI": {"Results": {"Error": {}}}}'
CENSUS_HEADER = ["NAME", *CENSUS_VARIABLES, "state"]
DEFAULT_MEASURES = (500, 10, 450, 60_000, 1_000, 800)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each table atomically, so streams never read a partial file."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(name, rows), table_dir / "_draft")
        (table_dir / "_draft").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(data_dir)


def make_geography(geo_id: int, level: str | None = "state", **columns) -> dict:
    row = {"geo_id": geo_id, "geo_fips": geo_id * 1000, "geo_name": f"Place {geo_id}"}
    return {**row, "geo_level": level, "state_id": geo_id, **columns}


def make_regional_history_row(
    geofips: int, year: int, value: object, **columns
) -> dict:
    return {
        "code": "STORED",
        "geofips": geofips,
        "geoname": "Stored place",
        "timeperiod": year,
        "quarter": 1,
        "cl_unit": "Millions",
        "unit_mult": Decimal(6),
        "datavalue": None if value is None else Decimal(str(value)),
        "dblast_update": at("2024-03-28"),
        **columns,
    }


def make_census_history_row(
    geo_id: int, year: int, measures: tuple = DEFAULT_MEASURES, **columns
) -> dict:
    row = {
        "geoname": "Stored place",
        **dict(zip(CENSUS_MEASURES, measures, strict=True)),
    }
    key = {"geo_id": geo_id, "timeperiod": year}
    return {**row, **key, "dblast_update": at("2024-03-28"), **columns}


def make_survey_response(
    state: int | None = 1, trust: int | None = 3, **columns
) -> dict:
    row = {
        "case_id": 1,
        "wave": 2020,
        "sample_weight": 1.0,
        "received_at": at("2020-09-01"),
    }
    return {
        **row,
        CONCERN: 0,
        SERIOUSNESS: 5,
        HOME_STATE: state,
        TRUST: trust,
        **columns,
    }


def make_regional_record(
    geofips: object, value: object = "10.5", year: object = 2024, **fields
) -> dict:
    return {
        "Code": "NEW",
        "GeoFips": str(geofips),
        "GeoName": "Landed place",
        "TimePeriod": str(year),
        "CL_UNIT": "Millions",
        "UNIT_MULT": "6",
        "DataValue": str(value),
        **fields,
    }


def make_regional_body(records: list) -> str:
    return json.dumps({"BEAAPI": {"Results": {"Data": records}}})


def make_census_cells(geo_id: object, measures: tuple = DEFAULT_MEASURES) -> list:
    return [
        "Landed place",
        *(None if cell is None else str(cell) for cell in (*measures, geo_id)),
    ]


def make_regional_payload(
    payload_id: int, body: list | str | None, year: int = 2024, **columns
) -> dict:
    text = make_regional_body(body) if isinstance(body, list) else body
    return {"series": "gdp", **_make_payload(payload_id, text, year), **columns}


def make_census_payload(
    payload_id: int, body: list | str | None, year: int = 2024, **columns
) -> dict:
    text = json.dumps([CENSUS_HEADER, *body]) if isinstance(body, list) else body
    return {**_make_payload(payload_id, text, year), **columns}


def make_survey_csv(responses: list[dict], header: tuple = HEADER_NAMES) -> str:
    """Build a survey release CSV from dicts keyed by lowercase code. Missing fields are empty."""
    records = [[str(row.get(name.lower(), "")) for name in header] for row in responses]
    return "".join(",".join(fields) + "\n" for fields in [header, *records])


def make_survey_file(file_id: int, content: str | bytes, wave: int = 2020) -> dict:
    data = content.encode() if isinstance(content, str) else content
    row = {"file_id": file_id, "file_name": f"release_{file_id}.csv"}
    return {**row, "wave": wave, "landed_at": RUN_TIME, "content": data}


def _make_payload(payload_id: int, body: str | None, year: int) -> dict:
    row = {"payload_id": payload_id, "page_id": 1, "request_year": year, "body": body}
    return {**row, "run_at": RUN_TIME, "fetched_at": RUN_TIME, "http_status": 200}
