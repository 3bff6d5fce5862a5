SELECT res_state, avg_trust_in_gov, perct_trust_in_gov, timeperiod
FROM {{state_trust}} WHERE timeperiod = 2020
