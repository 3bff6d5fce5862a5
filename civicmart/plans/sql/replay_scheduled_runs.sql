WITH settled AS (
    SELECT run_at, max(request_year) AS settled_year
    FROM {{census_lists}}
    WHERE lists IS NOT NULL AND year(run_at AT TIME ZONE 'UTC') - request_year BETWEEN 1 AND 6
    GROUP BY run_at
)
SELECT delivered.* EXCLUDE (origin), run_at AS dblast_update
FROM {{sound_census_rows}} AS delivered
JOIN settled ON origin.run_at = run_at AND timeperiod = settled_year
QUALIFY row_number() OVER (PARTITION BY geo_id, timeperiod ORDER BY run_at, origin.place) = 1
