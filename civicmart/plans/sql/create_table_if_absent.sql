SELECT 'gdp_history' AS table_name, count(*) AS row_count FROM gdp_history
UNION ALL SELECT 'rpp_history', count(*) FROM rpp_history
UNION ALL SELECT 'census_history', count(*) FROM census_history
