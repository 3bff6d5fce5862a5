SELECT
    *,
    (1 + 5 * (rank() OVER (layer ORDER BY value) - 1) // count(*) OVER layer)::INT AS colour_class
FROM (
    SELECT geo_id, geo_level, acs_timeperiod, COLUMNS('trust|capita|_rate|_at_rpp')::DOUBLE
    FROM {{final_indicators}}
) UNPIVOT (value FOR metric IN (COLUMNS('trust|capita|_rate|_at_rpp')))
WHERE value >= 0
WINDOW layer AS (PARTITION BY geo_level, acs_timeperiod, metric)
