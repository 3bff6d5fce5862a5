WITH figures AS (
    SELECT county.*, rpp.datavalue AS rpp_value
    FROM {{county_years}} AS county
    JOIN rpp_history AS rpp ON rpp.geofips = geo_fips AND rpp.timeperiod = county.timeperiod
    WHERE gdp_value > 0 AND rpp.datavalue > 0 AND total_population > 0
)
SELECT
    state_id, timeperiod,
    row_number() OVER (
        PARTITION BY state_id, timeperiod ORDER BY gdp_per_capita_at_rpp DESC, geo_id
    )::INT
        AS place,
    geo_id, geo_name, gdp_per_capita_at_rpp
FROM {{with_metrics}} WHERE gdp_per_capita_at_rpp IS NOT NULL
QUALIFY place <= 10
