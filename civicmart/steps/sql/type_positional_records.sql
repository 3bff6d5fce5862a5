SELECT
    payload_id, row_no, geoname, civ_labor_force_total, armed_forces, civ_employed,
    median_household_income, total_population, over16_population, geo_id
FROM {{census_rows}}
