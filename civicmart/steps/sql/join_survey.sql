SELECT COLUMNS('^geo_|state_id|trust|anes_') FROM {{latest_metrics}}
