SELECT
    source, run_at,
    CASE
        WHEN body IS NULL OR body SIMILAR TO '[ \t\n\v\f\r]*' THEN 'no_body'
        WHEN NOT json_valid(body) THEN 'not_json'
        WHEN entries IS NULL THEN 'no_data'
        WHEN entries = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome,
    count(*) AS payloads,
    coalesce(sum(entries), 0)::BIGINT AS records,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS bad_status
FROM {{responses}} GROUP BY ALL
