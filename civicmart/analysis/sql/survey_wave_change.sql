SELECT
    *, lag(timeperiod) OVER state AS previous_timeperiod,
    (avg_trust_in_gov - lag(avg_trust_in_gov) OVER state)::DECIMAL(12, 2) AS avg_change,
    (perct_trust_in_gov - lag(perct_trust_in_gov) OVER state)::DECIMAL(12, 2) AS perct_change
FROM {{state_trust}}
WINDOW state AS (PARTITION BY res_state ORDER BY timeperiod)
