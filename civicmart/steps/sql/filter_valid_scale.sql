FROM {{rename_coded_columns}} WHERE trust_in_gov BETWEEN 1 AND 5
