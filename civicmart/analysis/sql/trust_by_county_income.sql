WITH ranked AS (
    SELECT
        *, median_household_income AS income,
        (1 + 10 * (rank() OVER (same_wave ORDER BY income) - 1) // count(*) OVER same_wave)::INT
            AS decile
    FROM {{eligible_responses}}
    ASOF JOIN (FROM census_history WHERE median_household_income > 0)
        ON geo_id = county_id AND timeperiod <= wave
    WINDOW same_wave AS (PARTITION BY wave)
), answers AS (
    SELECT *, {'wave': wave, 'decile': decile} AS grouped FROM ranked
)
SELECT wave, decile, respondents, min_income, max_income, avg_trust_in_gov, perct_trust_in_gov
FROM {{trust_figures}}
JOIN (
    SELECT wave, decile, min(income) AS min_income, max(income) AS max_income
    FROM ranked GROUP BY ALL
)
    USING (wave, decile)
