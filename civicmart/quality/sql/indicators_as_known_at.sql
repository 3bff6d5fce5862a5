WITH cut_offs AS (
    SELECT make_date(year, 1, 1) AS known_at FROM range(2021, 2026) AS years(year)
), regional AS (
    FROM {{regional_history}} JOIN cut_offs ON dblast_update AT TIME ZONE 'UTC' < known_at
    QUALIFY timeperiod = max(timeperiod) OVER (PARTITION BY series, geofips, known_at)
), census AS (
    FROM census_history JOIN cut_offs ON dblast_update AT TIME ZONE 'UTC' < known_at
    QUALIFY timeperiod = max(timeperiod) OVER (PARTITION BY geo_id, known_at)
)
SELECT
    geo.geo_id, geo.known_at,
    census.timeperiod AS acs_timeperiod, total_population, median_household_income,
    gdp.timeperiod AS gdp_timeperiod, gdp.datavalue AS gdp_value,
    rpp.timeperiod AS rpp_timeperiod, rpp.datavalue AS rpp_value
FROM (FROM dim_geo, cut_offs) AS geo
LEFT JOIN census USING (geo_id, known_at)
LEFT JOIN regional AS gdp
    ON gdp.series = 'gdp' AND gdp.geofips = geo_fips AND gdp.known_at = geo.known_at
LEFT JOIN regional AS rpp
    ON rpp.series = 'rpp' AND rpp.geofips = geo_fips AND rpp.known_at = geo.known_at
