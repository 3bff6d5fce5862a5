FROM {{rename_coded_columns}} WHERE eligible_surv_seriousness IN (-9, -5, 4, 5)
