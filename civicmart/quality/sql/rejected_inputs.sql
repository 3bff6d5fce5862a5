WITH regional AS (
    FROM {{regional_lists}} WHERE series IN ('gdp', 'rpp') AND request_year BETWEEN 2019 AND 2024
    QUALIFY request_year = max(request_year) FILTER (records IS NOT NULL) OVER (PARTITION BY series)
), faults AS (
    SELECT
        payload_id,
        arg_min(reason, list_position(['missing_field', 'bad_number', 'repeated_key'], reason))
            AS fault
    FROM {{quarantine_regional_records}} GROUP BY payload_id
), beaten AS (
    SELECT payload_id
    FROM {{regional_records}}
    SEMI JOIN regional USING (payload_id)
    ANTI JOIN faults USING (payload_id)
    QUALIFY payload_id > min(payload_id) OVER (PARTITION BY series, geofips)
), judged(source, input_id, reason) AS (
    SELECT
        series, payload_id,
        CASE
            WHEN records IS NULL THEN 'no_answer'
            WHEN payload_id IN (FROM beaten) THEN 'key_taken'
            ELSE fault
        END
    FROM regional LEFT JOIN faults USING (payload_id)
    UNION ALL
    SELECT
        'census', payload_id,
        CASE
            WHEN lists IS NULL THEN 'no_answer'
            WHEN payload_id IN (SELECT payload_id FROM {{census_rows}} WHERE NOT readable)
                THEN 'bad_number'
        END
    FROM {{census_lists}} WHERE request_year = {{newest_census_year}}
    UNION ALL
    SELECT
        'survey', file_id,
        CASE
            WHEN header_columns = 0 THEN 'empty_file'
            WHEN len(missing_columns) > 0 THEN 'missing_columns'
            WHEN file_id > min(file_id) OVER (PARTITION BY wave, content) THEN 'repeated_file'
        END
    FROM {{survey_file_audit}} JOIN survey_files USING (file_id)
)
FROM judged WHERE reason IS NOT NULL
