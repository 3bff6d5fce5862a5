-- Trust figures by state code and wave.
WITH answers AS (
    SELECT *, {'res_state': v201014b, 'timeperiod': wave} AS grouped FROM survey_responses
)
FROM {{trust_figures}}
