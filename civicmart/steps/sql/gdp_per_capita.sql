SELECT geo_id, gdp_value, total_population, gdp_per_capita FROM {{latest_metrics}}
