SELECT
    geo_id, geo_name, geo_level, rpp_value,
    CASE WHEN gdp_value > 0 AND total_population > 0 AND rpp_value > 0
        THEN gdp_value::DOUBLE * 1000000 / total_population / rpp_value * 100
    END AS real_gdp_per_capita,
    CASE WHEN median_household_income > 0 AND rpp_value > 0
        THEN median_household_income / rpp_value * 100
    END AS real_household_income
FROM {{latest_metrics}}
