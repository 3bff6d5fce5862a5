SELECT coalesce(COLUMNS(*)::VARCHAR, 'NA')
FROM (
    SELECT * REPLACE (
        avg_trust_in_gov::DECIMAL(38, 2) AS avg_trust_in_gov,
        perct_trust_in_gov::DECIMAL(38, 2) AS perct_trust_in_gov,
        employment_rate::DECIMAL(38, 2) AS employment_rate,
        gdp_unit_multi::VARCHAR::DECIMAL(38, 6) AS gdp_unit_multi,
        gdp_value::VARCHAR::DECIMAL(38, 6) AS gdp_value,
        rpp_unit_multi::VARCHAR::DECIMAL(38, 6) AS rpp_unit_multi,
        rpp_value::VARCHAR::DECIMAL(38, 6) AS rpp_value
    )
    FROM {{final_indicators}}
)
