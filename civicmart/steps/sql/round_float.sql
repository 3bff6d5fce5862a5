SELECT
    geo_id, timeperiod, civ_employed::DOUBLE / nullif(civ_labor_force_total, 0) * 100 AS unrounded,
    round_even(unrounded * 100, 0) / 100 AS rounded
FROM census_history
