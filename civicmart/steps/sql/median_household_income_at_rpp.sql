SELECT geo_id, median_household_income, rpp_value, median_household_income_at_rpp
FROM {{latest_metrics}}
