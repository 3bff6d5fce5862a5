FROM (
    SELECT 'staging', 'survey_responses', 'table', count(*), 97 FROM survey_responses
    UNION ALL SELECT 'staging', 'gdp_history', 'table', count(*), 9 FROM gdp_history
    UNION ALL SELECT 'staging', 'rpp_history', 'table', count(*), 9 FROM rpp_history
    UNION ALL SELECT 'staging', 'census_history', 'table', count(*), 10 FROM census_history
    UNION ALL SELECT 'staging', 'state_summary', 'table', count(*), 4 FROM {{survey_state_summary}}
    UNION ALL SELECT 'staging', 'combined_table', 'view', count(*), 23 FROM {{combine_indicators}}
    UNION ALL SELECT 'mart', 'dim_geo', 'table', count(*), 5 FROM dim_geo
    UNION ALL SELECT 'mart', 'final_table', 'table', count(*), 28 FROM {{final_indicators}}
) AS published(layer, object_name, kind, row_count, column_count)
