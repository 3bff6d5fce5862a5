SELECT timeperiod, count(*) AS geographies, count(datavalue) AS figures
FROM gdp_history GROUP BY timeperiod
