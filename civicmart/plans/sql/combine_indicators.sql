WITH summary AS {{survey_state_summary}},
census AS (FROM census_history),
gdp AS (FROM gdp_history),
rpp AS (FROM rpp_history)
FROM {{combined}}
