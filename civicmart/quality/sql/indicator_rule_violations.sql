WITH census AS (
    SELECT
        *,
        [
            civ_labor_force_total, armed_forces, civ_employed,
            median_household_income, total_population, over16_population
        ] AS measures
    FROM census_history
), candidates AS (
    SELECT
        series AS source, geofips AS geo_key, timeperiod,
        unnest([
            if(own.datavalue IS NULL, 'missing_value', NULL),
            if(own.datavalue <= 0, 'not_positive', NULL),
            if(series = 'gdp' AND own.unit_mult IS DISTINCT FROM 6, 'not_millions', NULL),
            if(series = 'gdp' AND own.datavalue = prices.datavalue, 'same_as_rpp', NULL)
        ]) AS rule
    FROM {{regional_history}} AS own LEFT JOIN rpp_history AS prices USING (geofips, timeperiod)
    UNION ALL
    SELECT
        'census', geo_id, timeperiod,
        unnest([
            if(list_count(measures) < 6, 'missing_value', NULL),
            if(list_min(measures) < 0, 'negative_code', NULL),
            if(0 IN (total_population, civ_labor_force_total), 'zero_divisor', NULL),
            if(
                civ_labor_force_total BETWEEN 0 AND civ_employed::BIGINT - 1,
                'employed_over_force', NULL
            ),
            if(
                total_population BETWEEN 0 AND over16_population::BIGINT - 1,
                'adults_over_population', NULL
            )
        ])
    FROM census
)
FROM candidates WHERE rule IS NOT NULL
