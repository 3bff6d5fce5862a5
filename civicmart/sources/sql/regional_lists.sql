-- Regional payloads with their list of records, which is null if the payload doesn't answer.
SELECT * EXCLUDE (data), CASE WHEN json_type(data) = 'ARRAY' THEN data -> '$[*]' END AS records
FROM (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.BEAAPI.Results.Data')
        AS data
    FROM regional_payloads
)
