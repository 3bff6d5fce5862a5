WITH points AS (
    FROM (
        SELECT
            geo_level,
            if(geo_level = 'state', geo.avg_trust_in_gov, county.avg_trust_in_gov)::DOUBLE AS trust,
            COLUMNS('capita|_rate|_at_rpp')::DOUBLE
        FROM {{latest_metrics}} AS geo LEFT JOIN {{county_trust}} AS county USING (geo_id)
    ) UNPIVOT (value FOR metric IN (COLUMNS('capita|_rate|_at_rpp')))
    WHERE value >= 0 AND trust IS NOT NULL
), ranked AS (
    -- The rank from below less the rank from above is linear in the average rank.
    SELECT
        *,
        rank() OVER (cloud ORDER BY trust) - rank() OVER (cloud ORDER BY trust DESC) AS trust_rank,
        rank() OVER (cloud ORDER BY value) - rank() OVER (cloud ORDER BY value DESC) AS value_rank
    FROM points WINDOW cloud AS (PARTITION BY geo_level, metric)
), wanted AS (
    FROM
        unnest(['state', 'county']) AS levels(geo_level),
        unnest([
            'gdp_per_capita', 'employment_rate', 'gdp_at_rpp', 'gdp_per_capita_at_rpp',
            'median_household_income_at_rpp'
        ]) AS metrics(metric)
)
SELECT
    geo_level, metric, count(value) AS geographies,
    if(count(DISTINCT trust) > 1 AND count(DISTINCT value) > 1, corr(trust, value), NULL)
        AS pearson,
    if(pearson IS NULL, NULL, corr(trust_rank, value_rank)) AS spearman
FROM wanted LEFT JOIN ranked USING (geo_level, metric)
GROUP BY geo_level, metric
