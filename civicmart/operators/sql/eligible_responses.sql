-- The stored survey rows that count toward trust figures.
SELECT * FROM survey_responses
WHERE v200005 = 0 AND v201650 IN (-9, -5, 4, 5) AND v201233 BETWEEN 1 AND 5
