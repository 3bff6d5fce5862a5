WITH known AS (
    SELECT geofips, timeperiod AS year, datavalue::DOUBLE AS value
    FROM rpp_history WHERE datavalue > 0
), grid AS (
    SELECT DISTINCT geofips, timeperiod::INT AS timeperiod
    FROM known, range(2014, 2025) AS years(timeperiod)
)
SELECT
    grid.*,
    base.value + coalesce(
        (later.value - base.value) * (timeperiod - base.year) / (later.year - base.year), 0
    ) AS rpp_value,
    CASE
        WHEN base.year = timeperiod THEN 'observed'
        WHEN later.year IS NULL THEN 'carried'
        ELSE 'interpolated'
    END AS method,
    base.year AS base_year
FROM grid
ASOF JOIN known AS base ON base.geofips = grid.geofips AND base.year <= timeperiod
ASOF LEFT JOIN known AS later ON later.geofips = grid.geofips AND later.year > timeperiod
