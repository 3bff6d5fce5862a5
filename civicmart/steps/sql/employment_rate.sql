SELECT geo_id, civ_employed, civ_labor_force_total, employment_rate FROM {{latest_metrics}}
