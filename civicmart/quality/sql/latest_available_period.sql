WITH judged AS (
    SELECT
        *, year(run_at AT TIME ZONE 'UTC') AS run_year,
        if(entries IS NOT NULL AND run_year - request_year BETWEEN 1 AND 6, request_year, NULL)
            AS answered
    FROM {{responses}}
)
SELECT
    source, run_at, settled_year, coalesce(run_year - settled_year, 6)::INT AS attempts,
    count(DISTINCT page_id) AS pages_asked,
    count(DISTINCT page_id) FILTER (answered = settled_year) AS pages_answered
FROM (SELECT *, max(answered) OVER (PARTITION BY source, run_at) AS settled_year FROM judged)
GROUP BY ALL
