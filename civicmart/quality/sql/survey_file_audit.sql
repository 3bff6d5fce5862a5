SELECT
    file_id,
    TRY(decode(content)) IS NOT NULL AS valid_utf8,
    coalesce(len(records[1]), 0)::INT AS header_columns,
    list_filter(coded_names, lambda name: list_position(records[1], name) IS NULL)
        AS missing_columns,
    len(records[2:]) AS records,
    len(list_filter(records, lambda fields: len(fields) <> len(records[1]))) AS ragged_records,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM {{survey_file_records}}, {{coded_names}}
