WITH judged AS (
    SELECT
        payload_id, series, record_no,
        CASE
            WHEN code IS NULL THEN ['missing_field', 'Code']
            WHEN geofips_text IS NULL THEN ['missing_field', 'GeoFips']
            WHEN geoname IS NULL THEN ['missing_field', 'GeoName']
            WHEN timeperiod_text IS NULL THEN ['missing_field', 'TimePeriod']
            WHEN cl_unit IS NULL THEN ['missing_field', 'CL_UNIT']
            WHEN unit_mult_text IS NULL THEN ['missing_field', 'UNIT_MULT']
            WHEN datavalue_text IS NULL THEN ['missing_field', 'DataValue']
            WHEN geofips IS NULL THEN ['bad_number', 'GeoFips', geofips_text]
            WHEN timeperiod IS NULL THEN ['bad_number', 'TimePeriod', timeperiod_text]
            WHEN unit_mult IS NULL THEN ['bad_number', 'UNIT_MULT', unit_mult_text]
            WHEN datavalue IS NULL THEN ['bad_number', 'DataValue', datavalue_text]
            WHEN record_no > min(record_no) OVER (PARTITION BY payload_id, geofips)
                THEN ['repeated_key', 'GeoFips', geofips_text]
        END AS fault
    FROM {{regional_records}}
)
SELECT payload_id, series, record_no, fault[1] AS reason, fault[2] AS field, fault[3] AS raw_value
FROM judged WHERE fault IS NOT NULL
