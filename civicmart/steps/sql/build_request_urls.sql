SELECT geo_id, source, url FROM {{plan_source_requests}} WHERE attempt = 1
