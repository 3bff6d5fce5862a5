SELECT payload_id, row_no, geo_id, timeperiod FROM {{census_rows}}
