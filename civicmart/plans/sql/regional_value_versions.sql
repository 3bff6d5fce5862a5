WITH sightings AS (
    FROM {{regional_figures}}
    QUALIFY row_number() OVER (
        PARTITION BY series, geofips, timeperiod, fetched_at ORDER BY payload_id DESC,
        record_no DESC
    ) = 1
), changes AS (
    FROM sightings
    QUALIFY datavalue IS DISTINCT FROM
        lag(datavalue) OVER (PARTITION BY series, geofips, timeperiod ORDER BY fetched_at)
)
SELECT
    series, geofips, timeperiod, (row_number() OVER figure)::INT AS version, datavalue,
    fetched_at AS valid_from, lead(fetched_at) OVER figure AS valid_to,
    datavalue - lag(datavalue) OVER figure AS revision
FROM changes
WINDOW figure AS (PARTITION BY series, geofips, timeperiod ORDER BY fetched_at)
