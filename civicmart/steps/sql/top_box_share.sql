SELECT * EXCLUDE (avg_trust_in_gov) FROM {{state_trust}}
