-- The rows that the default run's strict load takes, for each series.
WITH sound AS (
    SELECT * FROM {{newest_regional_records}}
    WINDOW payload AS (PARTITION BY payload_id)
    QUALIFY count(DISTINCT geofips) OVER payload = count(*) OVER payload
        AND bool_and(
            code IS NOT NULL AND geoname IS NOT NULL AND cl_unit IS NOT NULL
            AND timeperiod IS NOT NULL AND unit_mult IS NOT NULL AND datavalue IS NOT NULL
        ) OVER payload
), beaten AS (
    SELECT payload_id FROM sound
    QUALIFY payload_id > min(payload_id) OVER (PARTITION BY series, geofips)
)
SELECT
    series, code, geofips, geoname, timeperiod, 4 AS quarter, cl_unit, unit_mult, datavalue,
    TIMESTAMPTZ '2025-12-28 00:00:00+00' AS dblast_update
FROM sound ANTI JOIN beaten USING (payload_id)
