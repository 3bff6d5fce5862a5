SELECT
    timeperiod,
    CASE grouping(region_name, division_name, state_id)
        WHEN 0 THEN 'state' WHEN 1 THEN 'division' WHEN 3 THEN 'region' ELSE 'country'
    END AS rollup_level,
    region_name, division_name, state_id, count(*) AS counties,
    sum(total_population)::BIGINT AS total_population, sum(gdp_value) AS gdp_value,
    sum(gdp_value)::DOUBLE * 1000000 / nullif(sum(total_population), 0) AS gdp_per_capita,
    100 * sum(civ_employed) / nullif(sum(civ_labor_force_total), 0) AS employment_rate
FROM {{county_years}} JOIN dim_state USING (state_id)
WHERE gdp_value >= 0 AND total_population >= 0 AND civ_employed >= 0 AND civ_labor_force_total >= 0
GROUP BY timeperiod, ROLLUP (region_name, division_name, state_id)
