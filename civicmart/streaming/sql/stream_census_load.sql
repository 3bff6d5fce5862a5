FROM census_history
UNION ALL
SELECT * EXCLUDE (origin), origin.fetched_at
FROM {{sound_census_rows}} ANTI JOIN census_history USING (geo_id, timeperiod)
QUALIFY row_number() OVER (PARTITION BY geo_id, timeperiod ORDER BY origin.place) = 1
