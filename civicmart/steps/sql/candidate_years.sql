SELECT DISTINCT
    series, run_at, page_id, attempt::INT AS attempt,
    (year(run_at AT TIME ZONE 'UTC') - attempt)::INT AS request_year
FROM regional_payloads, range(1, 7) AS attempts(attempt)
