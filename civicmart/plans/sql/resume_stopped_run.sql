WITH summary AS {{loaded_summary}},
census AS {{census_delivery}},
gdp AS {{load_gdp}},
rpp AS {{load_rpp}},
cells(table_name, geography, value) AS (
    SELECT 'gdp', geofips, datavalue::DECIMAL(38, 6) FROM gdp
    UNION ALL SELECT 'rpp', geofips, datavalue FROM rpp
    UNION ALL SELECT 'census', geo_id, total_population FROM census
    UNION ALL SELECT 'survey', v201014b, v201233 FROM {{survey_delivery}}
    UNION ALL SELECT 'summary', res_state, avg_trust_in_gov FROM summary
    UNION ALL SELECT 'combined', geo_id, gdp_value FROM {{combined}}
    UNION ALL SELECT 'final', geo_id, gdp_per_capita FROM {{finalised}}
)
SELECT
    name AS table_name, count(table_name) AS row_count, count(DISTINCT geography) AS geographies,
    sum(value) AS value_sum
FROM unnest(['gdp', 'rpp', 'census', 'survey', 'summary', 'combined', 'final']) AS names(name)
LEFT JOIN cells ON table_name = name
GROUP BY name
