WITH facts(source, timeperiod, geo_key) AS (
    SELECT series, timeperiod, geofips FROM {{regional_history}}
    UNION SELECT 'census', timeperiod, geo_id FROM census_history
    UNION SELECT 'survey', wave, v201014b FROM {{eligible_responses}}
), places AS (
    SELECT source, timeperiod, if(source IN ('gdp', 'rpp'), geo_fips, geo_id) AS geo_key, geo_level
    FROM dim_geo, (SELECT DISTINCT source, timeperiod FROM facts)
)
SELECT *, 'no_geography' AS problem
FROM facts ANTI JOIN places USING (source, timeperiod, geo_key)
WHERE geo_key IS NOT NULL
UNION
SELECT source, timeperiod, geo_key, 'no_fact'
FROM places ANTI JOIN facts USING (source, timeperiod, geo_key)
WHERE geo_key IS NOT NULL AND (source <> 'survey' OR geo_level = 'state')
