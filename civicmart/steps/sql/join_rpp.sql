SELECT COLUMNS('^geo_|state_id|^rpp_') FROM {{latest_metrics}}
