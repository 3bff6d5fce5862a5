-- Counties of a known state, in each year that has both their census and their GDP row.
SELECT geo.*, census.* EXCLUDE (geo_id), gdp.datavalue AS gdp_value
FROM dim_geo AS geo
JOIN census_history AS census ON census.geo_id = geo.geo_id
JOIN gdp_history AS gdp ON gdp.geofips = geo.geo_fips AND gdp.timeperiod = census.timeperiod
WHERE geo_level = 'county' AND state_id IS NOT NULL
