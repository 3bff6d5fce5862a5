SELECT COLUMNS('^(geo|state|civ|armed|median|total|over16|acs)_') FROM {{combine_indicators}}
