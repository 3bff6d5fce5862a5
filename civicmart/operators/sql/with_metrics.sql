-- The rows of `figures` with the five metrics.
SELECT
    *,
    TRY_CAST(trunc(gdp_value::DOUBLE * 1000000 / nullif(total_population, 0)) AS BIGINT)
        AS gdp_per_capita,
    round_even(civ_employed::DOUBLE / nullif(civ_labor_force_total, 0) * 100 * 100, 0) / 100
        AS employment_rate,
    TRY_CAST(trunc(gdp_value::DOUBLE * rpp_value::DOUBLE / 100) AS BIGINT) AS gdp_at_rpp,
    TRY_CAST(trunc(gdp_per_capita * rpp_value::DOUBLE / 100) AS BIGINT) AS gdp_per_capita_at_rpp,
    TRY_CAST(trunc(median_household_income * rpp_value::DOUBLE / 100) AS BIGINT)
        AS median_household_income_at_rpp
FROM figures
