WITH judged AS (
    SELECT
        series, geofips, timeperiod, fetched_at, dblast_update,
        newest.datavalue AS new_value, stored.datavalue AS old_value,
        CASE
            WHEN dblast_update IS NULL THEN 'inserted'
            WHEN fetched_at > dblast_update AND new_value IS DISTINCT FROM old_value THEN 'updated'
            ELSE 'kept'
        END AS action
    FROM {{regional_history}} AS stored
    FULL JOIN (FROM {{stream_regional_upsert}} WHERE series IN ('gdp', 'rpp')) AS newest
        USING (series, geofips, timeperiod)
)
SELECT
    series, geofips, timeperiod,
    if(action = 'kept', old_value, new_value) AS datavalue,
    if(action = 'kept', dblast_update, fetched_at) AS dblast_update,
    action
FROM judged
