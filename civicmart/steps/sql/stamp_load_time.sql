SELECT
    payload_id, record_no, code, geofips, geoname, timeperiod, 4 AS quarter, cl_unit, unit_mult,
    datavalue, TIMESTAMPTZ '2025-12-28 00:00:00+00' AS dblast_update
FROM {{regional_records}}
