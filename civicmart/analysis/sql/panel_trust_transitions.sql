WITH answers AS (
    SELECT case_id, wave, v201233 AS answer FROM {{eligible_responses}}
    QUALIFY row_number() OVER (
        PARTITION BY case_id, wave ORDER BY received_at DESC, v201233 DESC
    ) = 1
)
SELECT
    earlier.wave AS from_wave, later.wave AS to_wave,
    earlier.answer AS from_answer, later.answer AS to_answer, count(*) AS cases,
    cases / sum(cases) OVER (PARTITION BY earlier.wave, earlier.answer) AS share
FROM answers AS earlier
JOIN answers AS later ON later.case_id = earlier.case_id AND later.wave = earlier.wave + 4
GROUP BY earlier.wave, later.wave, earlier.answer, later.answer
