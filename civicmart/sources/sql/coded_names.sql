-- The coded columns as a file's header spells them.
SELECT list('V' || column_name[2:] ORDER BY column_name) AS coded_names
FROM (DESCRIBE survey_responses) WHERE column_name SIMILAR TO 'v[0-9].*'
