SELECT geo_id, gdp_per_capita, rpp_value, gdp_per_capita_at_rpp FROM {{latest_metrics}}
