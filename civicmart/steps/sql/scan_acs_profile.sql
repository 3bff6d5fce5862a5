SELECT payload_id, row_no, timeperiod AS request_year, cells
FROM {{census_rows}} WHERE timeperiod = {{newest_census_year}}
