FROM {{json_path_records}}
WHERE payload_id IN (SELECT payload_id FROM {{newest_regional_records}} WHERE series = 'gdp')
