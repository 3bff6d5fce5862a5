SELECT
    series, geofips, timeperiod, datavalue, fetched_at, payload_id,
    count(*) OVER (PARTITION BY series, geofips, timeperiod) AS sightings
FROM {{regional_figures}}
QUALIFY row_number() OVER (
    PARTITION BY series, geofips, timeperiod ORDER BY fetched_at DESC, payload_id DESC,
    record_no DESC
) = 1
