-- One row per geography, with the figures and metrics of each stored history's newest year.
WITH summary AS {{survey_state_summary}},
census AS (FROM census_history QUALIFY timeperiod = max(timeperiod) OVER ()),
gdp AS (FROM gdp_history),
rpp AS (FROM rpp_history),
figures AS {{combined}}
FROM {{with_metrics}}
