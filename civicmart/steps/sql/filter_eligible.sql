FROM {{rename_coded_columns}} WHERE eligible_concern = 0
