"""Analysis jobs for public trust, regional economic indicators and their relationship."""

from civicmart.analysis.context import (
    respondent_context,
    trust_by_county_income,
    trust_indicator_correlation,
)
from civicmart.analysis.economy import fill_price_index_gaps, gdp_growth
from civicmart.analysis.geography import (
    approx_income_quantiles,
    geography_rollup,
    map_layer_classes,
    purchasing_power,
    regional_inequality,
    top_counties_per_state,
)
from civicmart.analysis.items import (
    survey_item_correlations,
    survey_item_summary,
    trust_item_association,
)
from civicmart.analysis.trust import (
    panel_trust_transitions,
    survey_wave_change,
    trust_demographic_cube,
    weighted_trust_estimates,
)

__all__ = [
    "approx_income_quantiles",
    "fill_price_index_gaps",
    "gdp_growth",
    "geography_rollup",
    "map_layer_classes",
    "panel_trust_transitions",
    "purchasing_power",
    "regional_inequality",
    "respondent_context",
    "survey_item_correlations",
    "survey_item_summary",
    "survey_wave_change",
    "top_counties_per_state",
    "trust_by_county_income",
    "trust_demographic_cube",
    "trust_indicator_correlation",
    "trust_item_association",
    "weighted_trust_estimates",
]
