SELECT * EXCLUDE (perct_trust_in_gov) FROM {{state_trust}}
