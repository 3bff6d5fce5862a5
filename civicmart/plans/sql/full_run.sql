WITH summary AS {{loaded_summary}},
census AS {{census_delivery}},
gdp AS {{load_gdp}},
rpp AS {{load_rpp}}
FROM {{finalised}}
