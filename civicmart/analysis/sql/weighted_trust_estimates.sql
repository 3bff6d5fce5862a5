SELECT
    wave, v201014b AS res_state, count(*) AS respondents, any_value(m) AS weighted_mean,
    sum(if(v201233 <= 2, w, 0)) / sum(w) AS weighted_share,
    sum(w) ^ 2 / sum(w ^ 2) AS effective_n,
    sqrt(sum(w ^ 2 * (v201233 - m) ^ 2)) / sum(w) AS std_error
FROM (
    SELECT
        *, sample_weight / max(sample_weight) OVER state AS w,
        sum(sample_weight * v201233) OVER state / sum(sample_weight) OVER state AS m
    FROM {{eligible_responses}} WHERE isfinite(sample_weight) AND sample_weight > 0
    WINDOW state AS (PARTITION BY wave, v201014b)
)
GROUP BY ALL
