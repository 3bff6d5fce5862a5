"""Declared schemas and keys of the tables that jobs read."""

from civicmart.codebook import CODED_COLUMNS

FIGURE_TYPE = "decimal(24,6)"

SERIES = ("gdp", "rpp")
REGIONAL_KEY = ("geofips", "timeperiod")
CENSUS_KEY = ("geo_id", "timeperiod")

# Maps census API variables to measure columns, in request and response order.
CENSUS_VARIABLES = {
    "DP03_0003E": "civ_labor_force_total",
    "DP03_0006E": "armed_forces",
    "DP03_0004E": "civ_employed",
    "DP03_0062E": "median_household_income",
    "DP05_0001E": "total_population",
    "DP03_0001E": "over16_population",
}
CENSUS_MEASURES = tuple(CENSUS_VARIABLES.values())

REGIONAL_HISTORY_SCHEMA = (
    "code string, geofips bigint, geoname string, timeperiod int, quarter int, cl_unit string, "
    f"unit_mult {FIGURE_TYPE}, datavalue {FIGURE_TYPE}, dblast_update timestamp"
)
CENSUS_HISTORY_SCHEMA = (
    f"geoname string, {', '.join(f'{name} int' for name in CENSUS_MEASURES)}, "
    "geo_id bigint, timeperiod int, dblast_update timestamp"
)

_RESPONSE_SCHEMA = (
    "page_id bigint, request_year int, run_at timestamp, fetched_at timestamp, "
    "http_status int, body string"
)

PAYLOAD_TABLES = ("regional_payloads", "census_payloads")

INPUT_SCHEMAS = {
    "dim_state": "state_id bigint, state_name string, division_name string, region_name string",
    "dim_geo": "geo_id bigint, geo_fips bigint, geo_name string, geo_level string, state_id bigint",
    "regional_payloads": f"payload_id bigint, series string, {_RESPONSE_SCHEMA}",
    "census_payloads": f"payload_id bigint, {_RESPONSE_SCHEMA}",
    "survey_files": (
        "file_id bigint, file_name string, wave int, landed_at timestamp, content binary"
    ),
    "survey_responses": (
        "case_id bigint, wave int, county_id bigint, sample_weight double, "
        "interviewed_at timestamp, received_at timestamp, "
        + ", ".join(f"{name} bigint" for name in CODED_COLUMNS)
    ),
    "gdp_history": REGIONAL_HISTORY_SCHEMA,
    "rpp_history": REGIONAL_HISTORY_SCHEMA,
    "census_history": CENSUS_HISTORY_SCHEMA,
    "county_adults": "geo_id bigint, sex bigint, age_band string, education bigint, adults bigint",
}
