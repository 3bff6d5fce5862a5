WITH years AS (
    SELECT geo_id, geo_fips, timeperiod FROM dim_geo JOIN census_history USING (geo_id)
    UNION
    SELECT geo_id, geo_fips, timeperiod FROM dim_geo JOIN {{regional_history}} ON geofips = geo_fips
), figures AS (
    SELECT
        years.*, census.* EXCLUDE (geo_id, timeperiod),
        gdp.datavalue AS gdp_value, rpp.datavalue AS rpp_value
    FROM years
    LEFT JOIN census_history AS census USING (geo_id, timeperiod)
    LEFT JOIN gdp_history AS gdp ON gdp.geofips = geo_fips AND gdp.timeperiod = years.timeperiod
    LEFT JOIN rpp_history AS rpp ON rpp.geofips = geo_fips AND rpp.timeperiod = years.timeperiod
)
SELECT
    geo_id, timeperiod, total_population, median_household_income, gdp_value, rpp_value,
    gdp_per_capita, employment_rate, gdp_at_rpp, gdp_per_capita_at_rpp,
    median_household_income_at_rpp
FROM {{with_metrics}}
