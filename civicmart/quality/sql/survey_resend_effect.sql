WITH answers AS (
    SELECT *, {'wave': wave, 'res_state': v201014b} AS grouped FROM {{eligible_responses}}
    QUALIFY row_number() OVER (
        PARTITION BY case_id, wave ORDER BY received_at DESC, v201233 DESC, v201014b DESC NULLS LAST
    ) = 1
)
SELECT
    published.timeperiod AS wave, published.res_state, published.respondents AS records,
    published.avg_trust_in_gov, coalesce(once.respondents, 0) AS people,
    once.avg_trust_in_gov AS avg_trust_once
FROM {{state_trust}} AS published
LEFT JOIN {{trust_figures}} AS once
    ON once.wave = published.timeperiod AND once.res_state IS NOT DISTINCT FROM published.res_state
