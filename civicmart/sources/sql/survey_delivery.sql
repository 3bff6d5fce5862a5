-- The codes behind the summary, from every record of the distinct files with all coded columns.
SELECT wave, codes[1] AS v200005, codes[2] AS v201650, codes[3] AS v201233, codes[4] AS v201014b
FROM (
    SELECT
        wave,
        list_transform(['V200005', 'V201650', 'V201233', 'V201014b'], lambda name: TRY_CAST(
            regexp_extract(fields[list_position(header, name)], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT
        )) AS codes
    FROM (
        SELECT wave, records[1] AS header, unnest(records[2:]) AS fields
        FROM {{survey_file_records}}, {{coded_names}}
        WHERE list_has_all(records[1], coded_names)
            AND file_id IN (SELECT min(file_id) FROM survey_files GROUP BY wave, content)
    )
)
