SELECT
    wave, v201014b AS res_state, count(*) AS respondents, sum(v201233)::BIGINT AS trust_sum,
    count(*) FILTER (v201233 <= 2) AS trusting
FROM {{eligible_responses}} GROUP BY ALL
