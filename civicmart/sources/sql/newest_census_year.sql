-- The year on which the default run settles for the census.
SELECT max(request_year) FROM {{census_lists}}
WHERE lists IS NOT NULL AND request_year BETWEEN 2019 AND 2024
