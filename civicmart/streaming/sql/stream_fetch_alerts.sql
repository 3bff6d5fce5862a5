WITH pages AS (
    SELECT
        series, run_at, page_id,
        max(request_year) FILTER (records IS NOT NULL) AS page_year,
        max(page_year) OVER (PARTITION BY series, run_at) AS source_year,
        count(DISTINCT request_year)::INT AS years_tried
    FROM {{regional_lists}}
    WHERE year(run_at AT TIME ZONE 'UTC') - request_year BETWEEN 1 AND 6
    GROUP BY series, run_at, page_id
)
SELECT
    series, run_at, page_id, if(page_year IS NULL, 'failed', 'fell_back') AS alert,
    page_year, source_year, years_tried
FROM pages WHERE page_year IS NULL OR page_year < source_year
