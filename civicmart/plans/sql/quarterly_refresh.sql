WITH summary AS {{survey_state_summary}},
census AS (FROM {{load_census}} QUALIFY timeperiod = max(timeperiod) OVER ()),
gdp AS (
    FROM gdp_history UNION ALL FROM {{load_gdp}} ANTI JOIN gdp_history USING (geofips, timeperiod)
),
rpp AS (
    FROM rpp_history UNION ALL FROM {{load_rpp}} ANTI JOIN rpp_history USING (geofips, timeperiod)
)
FROM {{finalised}}
