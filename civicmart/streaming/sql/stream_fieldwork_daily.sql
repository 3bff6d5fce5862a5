SELECT
    wave, v201014b AS res_state, (interviewed_at AT TIME ZONE 'UTC')::DATE AS interview_day,
    count(*) AS interviews, sum(copies)::BIGINT AS records,
    count(*) FILTER (first_received > interviewed_at + INTERVAL 24 HOURS) AS late_interviews
FROM (
    SELECT case_id, wave, interviewed_at, v201014b, count(*) AS copies, min(received_at)
        AS first_received
    FROM survey_responses WHERE interviewed_at IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
