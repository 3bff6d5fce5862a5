SELECT geo_id, gdp_value, rpp_value, gdp_at_rpp FROM {{latest_metrics}}
