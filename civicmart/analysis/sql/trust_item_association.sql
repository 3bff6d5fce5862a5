WITH answers AS (
    FROM {{item_answers}} WHERE item <> 'v201233' AND trust BETWEEN 1 AND 5
), cells AS (
    SELECT
        wave, item, code, trust, coalesce(observed, 0) AS observed,
        by_code * by_trust / sum(observed) OVER (PARTITION BY wave, item) AS expected
    FROM (SELECT wave, item, code, count(*) AS by_code FROM answers GROUP BY ALL)
    JOIN (
        SELECT wave, item, trust, count(*) AS by_trust FROM answers GROUP BY ALL) USING (wave, item
    )
    LEFT JOIN (SELECT wave, item, code, trust, count(*) AS observed FROM answers GROUP BY ALL)
        USING (wave, item, code, trust)
)
SELECT
    wave, item, sum(observed)::BIGINT AS respondents,
    ((count(DISTINCT code) - 1) * (count(DISTINCT trust) - 1))::INT AS degrees,
    if(degrees > 0, sum((observed - expected) ^ 2 / expected), NULL) AS chi_square,
    sqrt(chi_square / respondents / (least(count(DISTINCT code), count(DISTINCT trust)) - 1))
        AS cramers_v
FROM cells GROUP BY wave, item
