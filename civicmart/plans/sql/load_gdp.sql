SELECT * EXCLUDE (series) FROM {{regional_delivery}} WHERE series = 'gdp'
