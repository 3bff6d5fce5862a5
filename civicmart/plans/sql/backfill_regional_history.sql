SELECT *, false AS added FROM {{regional_history}}
UNION ALL
SELECT
    series, code, geofips, geoname, timeperiod, 4, cl_unit, unit_mult, datavalue,
    TIMESTAMPTZ '2025-12-28 00:00:00+00', true
FROM {{regional_records}} ANTI JOIN {{regional_history}} USING (series, geofips, timeperiod)
WHERE series IN ('gdp', 'rpp') AND geofips IS NOT NULL AND timeperiod IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series, geofips, timeperiod ORDER BY payload_id, record_no
) = 1
