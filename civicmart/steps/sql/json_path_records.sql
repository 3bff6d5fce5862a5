SELECT
    payload_id, record_no, code AS "Code", geofips_text AS "GeoFips", geoname AS "GeoName",
    timeperiod_text AS "TimePeriod", cl_unit AS "CL_UNIT", unit_mult_text AS "UNIT_MULT",
    datavalue_text AS "DataValue"
FROM {{regional_records}}
