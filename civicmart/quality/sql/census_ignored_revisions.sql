WITH newest AS (
    FROM {{census_rows}} WHERE readable
    QUALIFY row_number() OVER (
        PARTITION BY geo_id, timeperiod ORDER BY fetched_at DESC, payload_id DESC, row_no DESC
    ) = 1
), delivered AS (
    FROM newest UNPIVOT (source_value FOR measure IN (COLUMNS('^(civ|armed|median|total|over16)_')))
), stored AS (
    FROM census_history
    UNPIVOT INCLUDE NULLS (
        stored_value FOR measure IN (COLUMNS('^(civ|armed|median|total|over16)_'))
    )
)
SELECT geo_id, timeperiod, measure, stored_value, source_value, payload_id
FROM delivered JOIN stored USING (geo_id, timeperiod, measure)
WHERE stored_value IS DISTINCT FROM source_value
