FROM {{state_trust}}
