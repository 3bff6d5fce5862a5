WITH placed AS (
    SELECT
        case_id, wave, v201233 AS trust_in_gov,
        CASE
            WHEN county_id IN (SELECT geo_id FROM dim_geo) THEN county_id
            WHEN v201014b IN (SELECT geo_id FROM dim_geo) THEN v201014b
        END AS geo_id
    FROM {{eligible_responses}}
)
SELECT
    placed.*, census.timeperiod AS acs_timeperiod, total_population, median_household_income,
    gdp.timeperiod AS gdp_timeperiod, gdp.datavalue AS gdp_value,
    rpp.timeperiod AS rpp_timeperiod, rpp.datavalue AS rpp_value
FROM placed
LEFT JOIN dim_geo USING (geo_id)
ASOF LEFT JOIN census_history AS census
    ON census.geo_id = placed.geo_id AND census.timeperiod <= wave
ASOF LEFT JOIN gdp_history AS gdp ON gdp.geofips = geo_fips AND gdp.timeperiod <= wave
ASOF LEFT JOIN rpp_history AS rpp ON rpp.geofips = geo_fips AND rpp.timeperiod <= wave
