SELECT
    case_id, wave, v201014b AS res_state, v200005 AS eligible_concern,
    v201650 AS eligible_surv_seriousness, v201233 AS trust_in_gov
FROM survey_responses
