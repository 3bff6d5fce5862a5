WITH both_states AS (
    SELECT geo_id, 'before' AS state, COLUMNS('capita|_rate|_at_rpp')::DOUBLE
    FROM {{latest_metrics}}
    UNION ALL
    SELECT geo_id, 'after', COLUMNS('capita|_rate|_at_rpp')::DOUBLE FROM {{quarterly_refresh}}
), paired AS (
    SELECT
        geo_id, metric,
        max(value) FILTER (state = 'before') AS old_value,
        max(value) FILTER (state = 'after') AS new_value
    FROM both_states UNPIVOT (value FOR metric IN (COLUMNS('capita|_rate|_at_rpp')))
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN old_value IS NULL THEN 'gained' WHEN new_value IS NULL THEN 'lost' ELSE 'changed' END
        AS kind
FROM paired WHERE old_value IS DISTINCT FROM new_value
