-- Each series' records of the year on which the default run settles.
SELECT * FROM {{regional_records}}
JOIN (
    SELECT series, max(request_year) AS request_year
    FROM {{regional_lists}}
    WHERE records IS NOT NULL AND request_year BETWEEN 2019 AND 2024
    GROUP BY series
) USING (series, request_year)
