SELECT
    wave, v201014b AS res_state, count(*) AS records,
    count(*) FILTER (v200005 = 0) AS no_concern,
    count(*) FILTER (credible) AS serious,
    count(*) FILTER (credible AND v201233 BETWEEN 1 AND 5) AS on_scale,
    count(*) FILTER (credible AND v201233 IN (1, 2)) AS trusting
FROM (SELECT *, v200005 = 0 AND v201650 IN (-9, -5, 4, 5) AS credible FROM survey_responses)
GROUP BY ALL
