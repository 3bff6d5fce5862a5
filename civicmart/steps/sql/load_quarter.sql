SELECT
    geofips, timeperiod, dblast_update, quarter,
    quarter(dblast_update AT TIME ZONE 'UTC')::INT AS stamp_quarter
FROM gdp_history
