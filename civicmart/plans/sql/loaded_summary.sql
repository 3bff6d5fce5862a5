-- The summary of the default wave from the landed survey files.
WITH answers AS (
    SELECT *, {'res_state': v201014b, 'timeperiod': wave} AS grouped
    FROM {{survey_delivery}} WHERE wave = 2020
)
FROM {{trust_figures}}
