SELECT payload_id, record_no, code, geofips, geoname, timeperiod, cl_unit, unit_mult, datavalue
FROM {{regional_records}}
