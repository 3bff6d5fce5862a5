SELECT payload_id, row_no, cells FROM {{census_rows}}
