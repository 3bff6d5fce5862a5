SELECT payload_id, record_no, datavalue_text AS text, datavalue AS number FROM {{regional_records}}
