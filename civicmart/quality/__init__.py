"""Data quality jobs that catch issues in source data and stored tables before they reach users."""

from civicmart.quality.deliveries import (
    latest_available_period,
    payload_health,
    quarantine_regional_records,
    rejected_inputs,
    strict_append_check,
    survey_file_audit,
)
from civicmart.quality.figures import (
    census_ignored_revisions,
    county_state_reconciliation,
    indicator_rule_violations,
    indicators_as_known_at,
    join_coverage_audit,
    refresh_change_report,
    revision_sizes,
)
from civicmart.quality.survey import (
    approx_survey_reach,
    survey_column_profile,
    survey_filter_funnel,
    survey_resend_effect,
)

__all__ = [
    "approx_survey_reach",
    "census_ignored_revisions",
    "county_state_reconciliation",
    "indicator_rule_violations",
    "indicators_as_known_at",
    "join_coverage_audit",
    "latest_available_period",
    "payload_health",
    "quarantine_regional_records",
    "refresh_change_report",
    "rejected_inputs",
    "revision_sizes",
    "strict_append_check",
    "survey_column_profile",
    "survey_file_audit",
    "survey_filter_funnel",
    "survey_resend_effect",
]
