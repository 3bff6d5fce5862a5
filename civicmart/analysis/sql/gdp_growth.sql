WITH counted AS (
    SELECT geofips, timeperiod, datavalue, datavalue::DOUBLE AS value
    FROM gdp_history WHERE datavalue > 0
)
SELECT
    own.geofips, own.timeperiod, own.datavalue AS gdp_value,
    own.value / max(other.value) FILTER (other.timeperiod = own.timeperiod - 1) - 1
        AS yearly_growth,
    (own.value / max(other.value) FILTER (other.timeperiod = own.timeperiod - 5)) ^ 0.2 - 1
        AS five_year_growth,
    own.value / max(other.value) AS share_of_peak
FROM counted AS own
JOIN counted AS other ON other.geofips = own.geofips AND other.timeperiod <= own.timeperiod
GROUP BY own.geofips, own.timeperiod, own.datavalue, own.value
