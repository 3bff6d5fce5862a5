-- The final table from `summary`, `census`, `gdp` and `rpp`.
WITH figures AS (
    SELECT * REPLACE (
        avg_trust_in_gov::DOUBLE AS avg_trust_in_gov,
        perct_trust_in_gov::DOUBLE AS perct_trust_in_gov,
        gdp_unit_multi::DOUBLE AS gdp_unit_multi, gdp_value::DOUBLE AS gdp_value,
        rpp_unit_multi::DOUBLE AS rpp_unit_multi, rpp_value::DOUBLE AS rpp_value
    )
    FROM {{combined}}
)
FROM {{with_metrics}}
