-- One row per answer to an item, from the rows without a concern that took the survey seriously.
SELECT *
FROM (
    SELECT row_number() OVER () AS row_id, wave, v201014b AS res_state, v201233
        AS trust, COLUMNS('^v2')
    FROM survey_responses WHERE v200005 = 0 AND v201650 IN (-9, -5, 4, 5)
) UNPIVOT (code FOR item IN (COLUMNS('^v2')))
WHERE code BETWEEN 1 AND 99 AND item NOT IN ('v200005', 'v200006', 'v201650', 'v201575', 'v201014b')
