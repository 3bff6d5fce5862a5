SELECT coalesce(COLUMNS(*)::VARCHAR, 'NA') FROM {{combine_indicators}}
