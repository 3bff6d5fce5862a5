-- Trust figures of the default wave by county.
WITH answers AS (SELECT *, {'geo_id': county_id} AS grouped FROM survey_responses WHERE wave = 2020)
FROM {{trust_figures}}
