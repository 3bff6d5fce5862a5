"""Batch jobs that load, refresh and publish warehouse tables."""

from civicmart.plans.acquisition import (
    fetch_chosen_indicators,
    fetch_sources,
    plan_source_requests,
)
from civicmart.plans.geography import extend_geography
from civicmart.plans.history import (
    backfill_regional_history,
    regional_value_versions,
    replay_scheduled_runs,
    upsert_regional_revisions,
)
from civicmart.plans.tables import (
    append_skip_existing,
    append_unique_gdp,
    append_unique_rpp,
    create_table_if_absent,
    materialize_query,
    replace_table,
    scan_table,
    superseded_folders,
)

__all__ = [
    "append_skip_existing",
    "append_unique_gdp",
    "append_unique_rpp",
    "backfill_regional_history",
    "create_table_if_absent",
    "extend_geography",
    "fetch_chosen_indicators",
    "fetch_sources",
    "materialize_query",
    "plan_source_requests",
    "regional_value_versions",
    "replace_table",
    "replay_scheduled_runs",
    "scan_table",
    "superseded_folders",
    "upsert_regional_revisions",
]
