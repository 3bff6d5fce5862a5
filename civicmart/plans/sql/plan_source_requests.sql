SELECT
    geo_id, source, attempt::INT AS attempt, (2025 - attempt)::INT AS request_year,
    CASE source
        WHEN 'census' THEN 'https://census.example/data/' || request_year
            || '/acs/acs1/profile?get=NAME,DP03_0003E,DP03_0006E,DP03_0004E,DP03_0062E,DP05_0001E'
            || ',DP03_0001E&for=' || geo_level || ':' || geo_id
        ELSE 'https://regional.example/api/data/?method=GetData&datasetname=Regional&TableName='
            || if(source = 'gdp', 'GDP', 'SARPP') || '&LineCode=1&Year=' || request_year
            || '&GeoFips=' || repeat('0', 5 - length(geo_fips::VARCHAR)) || geo_fips
            || '&ResultFormat=json'
    END AS url
FROM dim_geo, unnest(['gdp', 'rpp', 'census']) AS sources(source), range(1, 7) AS attempts(attempt)
