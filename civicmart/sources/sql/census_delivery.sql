-- The census rows that the default run's strict load takes.
SELECT * EXCLUDE (origin), TIMESTAMPTZ '2025-12-28 00:00:00+00' AS dblast_update
FROM {{sound_census_rows}}
WHERE timeperiod = {{newest_census_year}}
QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY origin.place) = 1
