-- Both stored regional tables, told apart by series.
SELECT 'gdp' AS series, * FROM gdp_history UNION ALL SELECT 'rpp', * FROM rpp_history
