SELECT COLUMNS('^geo_|state_id|gdp_(cl_unit|unit|value|time)') FROM {{latest_metrics}}
