-- Census payloads with their lists, header included, which are null if the payload doesn't answer.
SELECT
    * EXCLUDE (data),
    CASE
        WHEN json_type(data) = 'ARRAY'
            AND len(list_filter(json_type(data, '$[*]'), lambda kind: kind <> 'ARRAY')) = 0
        THEN list_transform(json_extract(data, '$[*]'), lambda cells: cells ->> '$[*]')
    END AS lists
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS data FROM census_payloads)
