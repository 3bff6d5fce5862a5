WITH figures AS (
    SELECT
        series, geofips, timeperiod,
        first(datavalue ORDER BY fetched_at, payload_id, record_no) AS first_value,
        last(datavalue ORDER BY fetched_at, payload_id, record_no) AS last_value,
        nullif(last_value - first_value, 0) / first_value AS change
    FROM {{regional_figures}} GROUP BY series, geofips, timeperiod
)
SELECT
    series, timeperiod, count(*) AS figures, count(change) AS revised, avg(change) AS mean_change,
    avg(abs(change)) AS mean_absolute_change, max(abs(change)) AS largest_change
FROM figures WHERE first_value > 0 GROUP BY ALL
