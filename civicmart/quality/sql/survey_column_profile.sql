WITH counts AS (
    SELECT wave, item, code, count(*) AS cells
    FROM survey_responses UNPIVOT INCLUDE NULLS (code FOR item IN (COLUMNS('^v2')))
    GROUP BY ALL
)
SELECT
    wave, item,
    sum(if(code IS NULL, cells, 0))::BIGINT AS null_cells,
    sum(if(code < 0, cells, 0))::BIGINT AS non_answers,
    sum(if(code >= 0, cells, 0))::BIGINT AS answers,
    count(*) FILTER (code >= 0) AS distinct_answers,
    min(code) FILTER (code >= 0) AS min_answer,
    max(code) FILTER (code >= 0) AS max_answer,
    first(code ORDER BY cells DESC, code) FILTER (code >= 0) AS top_answer
FROM counts GROUP BY ALL
