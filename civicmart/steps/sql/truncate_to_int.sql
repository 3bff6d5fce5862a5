SELECT
    geo_id, gdp_value::DOUBLE * 1000000 / nullif(total_population, 0) AS untruncated,
    gdp_per_capita AS truncated
FROM {{latest_metrics}}
