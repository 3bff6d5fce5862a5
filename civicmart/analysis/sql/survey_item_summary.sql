SELECT
    wave, res_state, item, count(*) AS answers,
    ((200 * sum(code)::BIGINT + answers) // (2 * answers) * 0.01)::DECIMAL(12, 2) AS mean_answer,
    ((200 * count(*) FILTER (code <= 2) + answers) // (2 * answers) * 0.01)::DECIMAL(12, 2)
        AS top_box_share
FROM {{item_answers}} WHERE item <> 'v201233' OR code <= 5
GROUP BY wave, res_state, item
