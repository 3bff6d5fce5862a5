FROM {{combine_indicators}}
