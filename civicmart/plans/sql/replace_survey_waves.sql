WITH delivered AS {{survey_delivery}},
answers AS (
    SELECT *, {'wave': wave, 'res_state': v201014b} AS grouped
    FROM (
        SELECT *, true AS replaced FROM delivered
        UNION ALL
        SELECT wave, v200005, v201650, v201233, v201014b, false
        FROM survey_responses ANTI JOIN delivered USING (wave)
    )
), counted AS (
    SELECT wave, v201014b AS res_state, replaced, count(*) AS records FROM answers GROUP BY ALL
)
SELECT counted.*, coalesce(respondents, 0) AS respondents, avg_trust_in_gov, perct_trust_in_gov
FROM counted
LEFT JOIN {{trust_figures}} AS trust
    ON trust.wave = counted.wave AND trust.res_state IS NOT DISTINCT FROM counted.res_state
