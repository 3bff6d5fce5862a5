"""Small input tables with many edge cases. All data is synthetic, including the corrupted text."""

import json
from decimal import Decimal
from itertools import product
from random import Random

from civicmart.codebook import (
    AGE,
    CODED_COLUMNS,
    CONCERN,
    HEADER_NAMES,
    SERIOUSNESS,
    SEX,
)
from tests import building
from tests.building import UNPUBLISHED_BODY, at

STATES = (1, 2, 4, 6)
COUNTIES = (*range(101, 141), 2**40)

EDGE_CASE_NAMES = (
    'Comma, "quote" and \\ slash',
    " padded\t",
    "",
    "NA",
    "#first",
    "line\nbreak",
    "carriage\r\nreturn\r",
    "Doña Añá",
    None,
)

RUN_TIMES = (at("2024-12-31T23:30"), at("2025-01-01T00:30"), at("2025-12-28"))
FETCH_TIMES = (
    at("2023-06-01"),
    at("2024-03-28"),
    at("2025-04-01"),
    at("2025-07-01"),
    at("2025-12-28"),
)
LOAD_TIMESTAMPS = (
    at("2020-12-31T23:59:59"),
    at("2021-01-01"),
    at("2023-04-01T02:00"),
    at("2024-03-28"),
)

INVALID_BODIES = (
    None,
    "",
    " \r\n",
    "<html>Later</html>",
    "null",
    '"text"',
    UNPUBLISHED_BODY,
)


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    return {
        "dim_state": [
            {
                "state_id": state,
                "state_name": f"State {state}",
                "division_name": f"Division {state // 3}",
                "region_name": f"Region {state // 5}",
            }
            for state in STATES
        ],
        "dim_geo": _make_geographies(rng),
        "gdp_history": _make_regional_history(rng, range(2012, 2024)),
        "rpp_history": _make_regional_history(rng, range(2011, 2023)),
        "census_history": _make_census_history(rng),
        "regional_payloads": _make_regional_payloads(rng),
        "census_payloads": _make_census_payloads(rng),
        "survey_responses": _make_survey_responses(rng),
        "survey_files": _make_survey_files(rng),
        "county_adults": [
            {
                "geo_id": county,
                "sex": sex,
                "age_band": "65+",
                "education": 2,
                "adults": adults,
            }
            for county, sex, adults in (
                (101, 1, 30),
                (101, 2, None),
                (102, 1, 0),
                (-5, 9, 1),
            )
        ],
    }


def _sample_with_edge_cases(
    rng: Random, default: object, *edge_cases: object, share: float = 0.2
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def _make_geographies(rng: Random) -> list[dict]:
    counties = [
        building.make_geography(
            county,
            _sample_with_edge_cases(rng, "county", "County", None, share=0.1),
            geo_fips=_sample_with_edge_cases(
                rng, county * 1000, None, 101_000, 101_000, -7
            ),
            geo_name=EDGE_CASE_NAMES[county % len(EDGE_CASE_NAMES)],
            state_id=_sample_with_edge_cases(rng, 6, 1, 1, 2, 99, None, share=0.5),
        )
        for county in COUNTIES
    ]
    return [*map(building.make_geography, (*STATES, 8)), *counties]


def _make_regional_history(rng: Random, years: range) -> list[dict]:
    edge_cases = (None, 0, -3.5, 100, 100, "0.000001", "999999999999999999")
    short_series_keys = [(7, years[0]), (9, years[0]), (9, years[-1])]
    sampled_keys = [
        key for key in product((0, *STATES, *COUNTIES), years) if rng.random() < 0.8
    ]
    return [
        building.make_regional_history_row(
            geo_id * 1000,
            year,
            _sample_with_edge_cases(
                rng, rng.randrange(80_000, 120_000) / 1000, *edge_cases
            ),
            unit_mult=_sample_with_edge_cases(rng, Decimal(6), None, Decimal(0)),
            cl_unit=_sample_with_edge_cases(rng, "Millions", None, ""),
            dblast_update=rng.choice(LOAD_TIMESTAMPS),
        )
        for geo_id, year in sampled_keys + short_series_keys
    ]


def _make_measures(rng: Random, *edge_cases: object, share: float) -> tuple:
    defaults = (
        measure + 25 * rng.randrange(12) for measure in building.DEFAULT_MEASURES
    )
    return tuple(
        _sample_with_edge_cases(rng, measure, *edge_cases, share=share)
        for measure in defaults
    )


def _make_census_history(rng: Random) -> list[dict]:
    return [
        building.make_census_history_row(
            geo_id,
            year,
            _make_measures(rng, None, 0, -666_666_666, 2**31 - 1, share=0.08),
            dblast_update=rng.choice(LOAD_TIMESTAMPS),
        )
        for geo_id, year in product(
            (72, *STATES, *COUNTIES), (2017, 2019, 2021, 2022, 2023)
        )
        if rng.random() < 0.85
    ]


def _make_landing_metadata(rng: Random) -> dict:
    return {
        "page_id": rng.randrange(12),
        "run_at": rng.choice(RUN_TIMES),
        "fetched_at": rng.choice(FETCH_TIMES),
        "http_status": _sample_with_edge_cases(rng, 200, None, 503),
    }


def _sample_year(rng: Random) -> int:
    return _sample_with_edge_cases(
        rng, rng.choice((2023, 2024)), 2013, 2018, 2019, 2022, 2025
    )


def _make_record(rng: Random, geo_id: int, year: int) -> object:
    fields = building.make_regional_record(
        f"{geo_id * 1000:08d}", rng.choice(("99.5", "99.50", " 101 ")), year
    )
    edge_case_overrides = (
        {
            "DataValue": rng.choice(
                ("(NA)", "1,234.5", "", "1e3", "0.1234567", "1" * 19, None)
            )
        },
        {"GeoFips": rng.choice(("unknown", str(2**63), "+1000 ", "1000\n", None))},
        {"TimePeriod": rng.choice(("2024Q1", str(2**31), "2021"))},
        {"UNIT_MULT": "six", "NoteRef": "1"},
        {"GeoName": None},
    )
    lowercase_fields = {name.lower(): value for name, value in fields.items()}
    edge_cases = [{**fields, **override} for override in edge_case_overrides]
    return _sample_with_edge_cases(
        rng, fields, *edge_cases, lowercase_fields, None, 7, ["list"], share=0.12
    )


def _make_regional_payloads(rng: Random) -> list[dict]:
    payloads = []
    for payload_id in range(260):
        year = _sample_year(rng)
        geo_ids = rng.choices((0, *STATES, *COUNTIES), k=rng.randrange(5))
        valid_json = building.make_regional_body(
            [_make_record(rng, geo_id, year) for geo_id in geo_ids]
        )
        malformed_bodies = (
            valid_json[:-3],
            valid_json + " trailing",
            f"[{valid_json}]",
            building.make_regional_body({}),
        )
        body = _sample_with_edge_cases(
            rng, valid_json, *INVALID_BODIES, *malformed_bodies
        )
        series = _sample_with_edge_cases(
            rng, rng.choice(("gdp", "rpp")), "GDP", "../other", share=0.1
        )
        payloads.append(
            building.make_regional_payload(
                payload_id, body, year, series=series, **_make_landing_metadata(rng)
            )
        )
    failed_run_payload = building.make_regional_payload(
        2**40, None, 2020, run_at=at("2021-03-28")
    )
    return [*payloads, failed_run_payload]


def _make_census_payloads(rng: Random) -> list[dict]:
    payloads = []
    for payload_id in range(120):
        extra_columns = rng.sample(
            ("DP03_0005E", "DP03_0005E", "county", None), rng.randrange(3)
        )
        rows = [
            building.make_census_cells(
                geo_id, _make_measures(rng, None, "N", " -5 ", 2**31, share=0.03)
            )
            + rng.choices(("4.5", "-1", "250,000+", None), k=len(extra_columns))
            for geo_id in rng.choices((72, *STATES, *COUNTIES), k=rng.randrange(5))
        ]
        rows = [
            _sample_with_edge_cases(rng, row, row[:5], [], share=0.04) for row in rows
        ]
        valid_json = json.dumps(
            [building.CENSUS_HEADER + extra_columns, *rows], indent=1
        )
        malformed_bodies = (
            valid_json[:-2],
            valid_json + "]",
            "[]",
            '[["NAME"], null]',
            '[["NAME"], 3]',
        )
        body = _sample_with_edge_cases(
            rng, valid_json, *INVALID_BODIES, *malformed_bodies
        )
        year = _sample_year(rng)
        payloads.append(
            building.make_census_payload(
                payload_id, body, year, **_make_landing_metadata(rng)
            )
        )
    return payloads


def _make_answers(rng: Random) -> dict:
    codes = {
        name: _sample_with_edge_cases(
            rng, rng.randint(1, 5), None, -9, 0, 99, 100, 2**40, share=0.1
        )
        for name in CODED_COLUMNS
    }
    state = _sample_with_edge_cases(rng, rng.choice((*STATES, 6)), None, -1, 86)
    return {
        **codes,
        **building.make_survey_response(
            state,
            _sample_with_edge_cases(rng, rng.randint(1, 5), None, -9, 6, share=0.1),
        ),
        CONCERN: _sample_with_edge_cases(rng, 0, 1, None, share=0.1),
        SERIOUSNESS: _sample_with_edge_cases(rng, 5, -9, -8, -5, 3, 4, None),
        SEX: _sample_with_edge_cases(rng, rng.randint(1, 2), None, -9, share=0.1),
        AGE: _sample_with_edge_cases(
            rng, rng.randint(18, 80), None, -9, 17, 34, 35, 64, 65
        ),
    }


def _make_survey_responses(rng: Random) -> list[dict]:
    interview_times = (
        None,
        at("2020-08-31T23:59:59"),
        at("2020-09-01"),
        at("2020-10-05T08:00"),
    )
    received_times = (
        at("2020-09-02"),
        at("2020-09-02T00:00:00.000001"),
        at("2020-10-05T09:00"),
    )
    invalid_weights = (None, 0.0, -1.0, float("inf"), float("nan"))
    rows = [
        {
            **_make_answers(rng),
            "case_id": rng.randrange(250),
            "wave": rng.choice((2016, 2018, 2020, 2020, 2020, 2024)),
            "county_id": _sample_with_edge_cases(
                rng, rng.choice(COUNTIES[5:]), None, 999, 101, 101
            ),
            "sample_weight": _sample_with_edge_cases(
                rng, rng.uniform(0.2, 3), *invalid_weights, share=0.1
            ),
            "interviewed_at": rng.choice(interview_times),
            "received_at": rng.choice(received_times),
        }
        for _ in range(1_200)
    ]
    return rows + rng.choices(rows, k=60)


def _make_survey_files(rng: Random) -> list[dict]:
    def make_csv(num_records: int, note: str = "", exclude_columns: tuple = ()) -> str:
        header = [
            name for name in (*HEADER_NAMES, "Note") if name not in exclude_columns
        ]
        answers = [{**_make_answers(rng), "note": note} for _ in range(num_records)]
        return building.make_survey_csv(answers, tuple(rng.sample(header, len(header))))

    duplicate_csv = make_csv(5)
    contents = [
        duplicate_csv,
        duplicate_csv,
        "",
        "\n\r\n",
        make_csv(0),
        make_csv(4, exclude_columns=("V201233", "V200006")),
        "\N{BYTE ORDER MARK}" + make_csv(9).replace("\n", "\r\n\r\n"),
        make_csv(9, note='"a, ""b""\\\nc"')
        .replace(",3,", ',"3",')
        .replace(",2,", ", 2 ,"),
        make_csv(9, note="café").encode("latin-1"),
        make_csv(6).rstrip("\n") + ",surplus\n1,2,3",
    ]
    files = [
        building.make_survey_file(file_id, content)
        for file_id, content in enumerate(contents)
    ]
    other_waves = {2016: make_csv(0), 2028: make_csv(3)}
    return files + [
        building.make_survey_file(wave, text, wave)
        for wave, text in other_waves.items()
    ]
