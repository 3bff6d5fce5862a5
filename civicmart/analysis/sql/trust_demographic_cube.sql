WITH answers AS (
    SELECT
        *,
        {'wave': wave, 'party': party, 'education': education, 'sex': sex, 'age_band': age_band}
            AS grouped
    FROM
        survey_responses,
        unnest(['all', if(v201231x BETWEEN 1 AND 7, v201231x::VARCHAR, 'unknown')])
            AS parties(party),
        unnest(['all', if(v201511x BETWEEN 1 AND 5, v201511x::VARCHAR, 'unknown')])
            AS levels(education),
        unnest(['all', if(v201600 BETWEEN 1 AND 2, v201600::VARCHAR, 'unknown')]) AS sexes(sex),
        unnest(['all', CASE
            WHEN v201507x BETWEEN 18 AND 34 THEN '18-34'
            WHEN v201507x BETWEEN 35 AND 64 THEN '35-64'
            WHEN v201507x >= 65 THEN '65+'
            ELSE 'unknown'
        END]) AS bands(age_band)
)
FROM {{trust_figures}}
