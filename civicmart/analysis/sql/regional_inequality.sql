WITH members AS (
    SELECT
        timeperiod, unnest([state_id, NULL]) AS state_id, total_population,
        gdp_value::DOUBLE * 1000000 / total_population AS x
    FROM {{county_years}} WHERE gdp_value > 0 AND total_population > 0
), shares AS (
    SELECT
        *, total_population / sum(total_population) OVER place AS p,
        sum(x * total_population) OVER place / sum(total_population) OVER place AS m
    FROM members WINDOW place AS (PARTITION BY timeperiod, state_id)
), curve AS (
    -- The Gini is one minus twice the area under the Lorenz curve.
    SELECT
        *,
        sum(p * x / m) OVER (PARTITION BY timeperiod, state_id ORDER BY x ROWS UNBOUNDED PRECEDING)
            AS lorenz
    FROM shares
)
SELECT
    timeperiod, state_id, count(*) AS counties, any_value(m) AS mean_gdp_per_capita,
    1 - sum(p * (2 * lorenz - p * x / m)) AS gini, sum(p * x / m * ln(x / m)) AS theil
FROM curve GROUP BY ALL HAVING counties >= 2
