-- The rows of the census payloads in which every row is readable.
SELECT
    geoname, civ_labor_force_total, armed_forces, civ_employed, median_household_income,
    total_population, over16_population, geo_id, timeperiod,
    {'run_at': run_at, 'fetched_at': fetched_at, 'place': [payload_id, row_no]} AS origin
FROM {{census_rows}}
QUALIFY bool_and(readable) OVER (PARTITION BY payload_id)
