WITH figures AS (
    FROM (
        SELECT dim_geo.*, timeperiod, 'gdp' AS measure, datavalue::DECIMAL(38, 6) AS value
        FROM dim_geo JOIN gdp_history ON geofips = geo_fips
        UNION ALL
        SELECT dim_geo.*, timeperiod, measure, value
        FROM dim_geo
        JOIN (FROM census_history UNPIVOT (value FOR measure IN (total_population, civ_employed)))
            USING (geo_id)
    ) WHERE value >= 0
)
SELECT
    state.geo_id AS state_id, state.timeperiod, state.measure, state.value AS state_value,
    (SELECT count(*) FROM dim_geo WHERE geo_level = 'county' AND state_id = state.geo_id)
        AS counties,
    count(county.value) AS counties_reported,
    coalesce(sum(county.value), 0) AS county_sum,
    state.value - county_sum AS gap
FROM figures AS state
LEFT JOIN figures AS county ON county.geo_level = 'county' AND county.state_id = state.geo_id
    AND county.timeperiod = state.timeperiod AND county.measure = state.measure
WHERE state.geo_level = 'state'
GROUP BY state.geo_id, state.timeperiod, state.measure, state.value
