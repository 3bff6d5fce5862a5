WITH regional AS (
    FROM {{regional_records}}
    WHERE request_year BETWEEN 2019 AND 2024 AND geofips IS NOT NULL AND datavalue IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series, geofips
        ORDER BY request_year DESC, fetched_at DESC, payload_id DESC, record_no DESC
    ) = 1
), census AS (
    FROM {{census_rows}}
    WHERE timeperiod BETWEEN 2019 AND 2024 AND readable
    QUALIFY row_number() OVER (
        PARTITION BY geo_id ORDER BY timeperiod DESC, fetched_at DESC, payload_id DESC, row_no DESC
    ) = 1
), figures AS (
    SELECT
        geo_id, census.timeperiod AS acs_timeperiod,
        gdp.request_year AS gdp_timeperiod, gdp.datavalue AS gdp_value,
        rpp.request_year AS rpp_timeperiod, rpp.datavalue AS rpp_value,
        total_population, civ_employed, civ_labor_force_total, median_household_income
    FROM dim_geo
    LEFT JOIN census USING (geo_id)
    LEFT JOIN regional AS gdp ON gdp.series = 'gdp' AND gdp.geofips = geo_fips
    LEFT JOIN regional AS rpp ON rpp.series = 'rpp' AND rpp.geofips = geo_fips
)
SELECT
    geo_id, acs_timeperiod, gdp_timeperiod, rpp_timeperiod,
    gdp_per_capita, employment_rate, gdp_at_rpp, gdp_per_capita_at_rpp,
    median_household_income_at_rpp
FROM {{with_metrics}}
