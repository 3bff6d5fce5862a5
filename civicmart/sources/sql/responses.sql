-- The payloads of both APIs; entries is null for one that doesn't answer.
SELECT * EXCLUDE (series, records), series AS source, len(records) AS entries
FROM {{regional_lists}}
UNION ALL BY NAME
SELECT * EXCLUDE (lists), 'census' AS source, len(lists[2:]) AS entries
FROM {{census_lists}}
