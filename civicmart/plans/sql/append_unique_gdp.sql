FROM gdp_history
