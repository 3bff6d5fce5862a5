-- Every regional record: its fields as delivered (*_text) and as typed columns.
SELECT
    *,
    TRY_CAST(regexp_extract(geofips_text, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS geofips,
    TRY_CAST(regexp_extract(timeperiod_text, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS timeperiod,
    TRY_CAST(
        regexp_extract(unit_mult_text, '^ *([+-]?[0-9]+(\.[0-9]{1,6})?) *$', 1) AS DECIMAL(24, 6)
    ) AS unit_mult,
    TRY_CAST(
        regexp_extract(datavalue_text, '^ *([+-]?[0-9]+(\.[0-9]{1,6})?) *$', 1) AS DECIMAL(24, 6)
    ) AS datavalue
FROM (
    SELECT
        * EXCLUDE (record),
        record ->> '$.Code' AS code,
        record ->> '$.GeoFips' AS geofips_text,
        record ->> '$.GeoName' AS geoname,
        record ->> '$.TimePeriod' AS timeperiod_text,
        record ->> '$.CL_UNIT' AS cl_unit,
        record ->> '$.UNIT_MULT' AS unit_mult_text,
        record ->> '$.DataValue' AS datavalue_text
    FROM (
        SELECT
            payload_id, series, request_year, fetched_at,
            generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
        FROM {{regional_lists}}
    )
)
