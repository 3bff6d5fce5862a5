FROM census_history
UNION ALL
FROM {{census_delivery}} ANTI JOIN census_history USING (geo_id, timeperiod)
