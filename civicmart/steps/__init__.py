"""Individual pipeline steps exposed as read-only jobs, for tracing unexpected values to their source."""

from civicmart.steps.combining import (
    employment_rate,
    fill_missing_label,
    gdp_at_rpp,
    gdp_per_capita,
    gdp_per_capita_at_rpp,
    join_census,
    join_gdp,
    join_rpp,
    join_survey,
    median_household_income_at_rpp,
    project_combined,
    round_float,
    truncate_to_int,
)
from civicmart.steps.parsing import (
    build_request_urls,
    candidate_years,
    decode_utf8_lossy,
    drop_header_row,
    json_path_records,
    load_quarter,
    parse_numbers,
    scan_acs_profile,
    scan_bea_gdp,
    scan_bea_rpp,
    select_survey_columns,
    stamp_load_time,
    tag_period,
    type_named_records,
    type_positional_records,
)
from civicmart.steps.summarising import (
    conditional_count,
    filter_eligible,
    filter_serious,
    filter_valid_scale,
    group_mean,
    rename_coded_columns,
    round_decimal,
    top_box_share,
)

__all__ = [
    "build_request_urls",
    "candidate_years",
    "conditional_count",
    "decode_utf8_lossy",
    "drop_header_row",
    "employment_rate",
    "fill_missing_label",
    "filter_eligible",
    "filter_serious",
    "filter_valid_scale",
    "gdp_at_rpp",
    "gdp_per_capita",
    "gdp_per_capita_at_rpp",
    "group_mean",
    "join_census",
    "join_gdp",
    "join_rpp",
    "join_survey",
    "json_path_records",
    "load_quarter",
    "median_household_income_at_rpp",
    "parse_numbers",
    "project_combined",
    "rename_coded_columns",
    "round_decimal",
    "round_float",
    "scan_acs_profile",
    "scan_bea_gdp",
    "scan_bea_rpp",
    "select_survey_columns",
    "stamp_load_time",
    "tag_period",
    "top_box_share",
    "truncate_to_int",
    "type_named_records",
    "type_positional_records",
]
