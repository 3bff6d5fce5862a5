SELECT
    geoname, civ_labor_force_total, armed_forces, civ_employed, median_household_income,
    total_population, over16_population, geo_id, timeperiod,
    TIMESTAMPTZ '2025-12-28 00:00:00+00' AS dblast_update
FROM {{census_rows}} ANTI JOIN census_history USING (geo_id, timeperiod)
WHERE readable
QUALIFY row_number() OVER (PARTITION BY geo_id, timeperiod ORDER BY payload_id, row_no) = 1
