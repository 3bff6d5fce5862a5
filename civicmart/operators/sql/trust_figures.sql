-- Trust figures of the eligible rows of `answers`, for each value of its struct column `grouped`.
-- Integer division rounds exactly, which DuckDB's decimal division would not.
SELECT
    unnest(grouped),
    respondents,
    ((200 * total + respondents) // (2 * respondents) * 0.01)::DECIMAL(12, 2) AS avg_trust_in_gov,
    ((200 * trusting + respondents) // (2 * respondents) * 0.01)::DECIMAL(12, 2)
        AS perct_trust_in_gov
FROM (
    SELECT
        grouped, count(*) AS respondents, sum(v201233)::BIGINT AS total,
        count(*) FILTER (v201233 <= 2) AS trusting
    FROM answers
    WHERE v200005 = 0 AND v201650 IN (-9, -5, 4, 5) AND v201233 BETWEEN 1 AND 5
    GROUP BY grouped
)
