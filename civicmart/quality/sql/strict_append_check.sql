WITH keys AS (
    SELECT payload_id, series, geofips, timeperiod, count(*) AS copies
    FROM {{regional_records}} WHERE geofips IS NOT NULL AND timeperiod IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT
        payload_id, series, len(records) AS records,
        (any_value(len(records)) - coalesce(sum(copies), 0))::BIGINT AS null_keys,
        count(*) FILTER (copies > 1) AS repeated_keys,
        count(dblast_update) AS stored_keys
    FROM {{regional_lists}}
    LEFT JOIN keys USING (payload_id, series)
    LEFT JOIN {{regional_history}} USING (series, geofips, timeperiod)
    WHERE series IN ('gdp', 'rpp') AND records IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, null_keys + repeated_keys + stored_keys = 0 AS accepted FROM counted
