SELECT
    geo_id, geo_name, state_id, coalesce(own.respondents, 0) AS respondents,
    own.avg_trust_in_gov, own.perct_trust_in_gov, of_state.avg_trust_in_gov AS state_avg_trust,
    gdp_per_capita, employment_rate, gdp_at_rpp, gdp_per_capita_at_rpp,
    median_household_income_at_rpp
FROM {{latest_metrics}}
LEFT JOIN {{county_trust}} AS own USING (geo_id)
LEFT JOIN {{survey_state_summary}} AS of_state ON res_state = state_id
WHERE geo_level = 'county'
