-- The regional records whose geography, year and value are readable.
SELECT * FROM {{regional_records}}
WHERE geofips IS NOT NULL AND timeperiod IS NOT NULL AND datavalue IS NOT NULL
