-- Each survey file's records as lists of fields, header first. Bytes beyond ASCII read as '?'.
WITH texts AS (
    SELECT
        *,
        replace(decode(regexp_replace(
            regexp_replace(content::VARCHAR, '^\\xEF\\xBB\\xBF', ''), '\\x[89A-F][0-9A-F]', '?', 'g'
        )::BLOB), chr(13) || chr(10), chr(10)) AS text
    FROM survey_files
)
SELECT
    * EXCLUDE (text),
    list_transform(
        regexp_extract_all(text, '(?:"[^"]*"|[^\n])+'),
        lambda record: list_transform(
            regexp_extract_all(record || ',', '((?:"[^"]*")*[^,]*),', 1),
            lambda field: regexp_replace(field, '(?s)^"(.*)"$', '\1')
        )
    ) AS records
FROM texts
