SELECT
    wave, res_state, trust_sum / respondents AS unrounded,
    ((200 * trust_sum + respondents) // (2 * respondents) * 0.01)::DECIMAL(12, 2) AS rounded
FROM {{conditional_count}}
