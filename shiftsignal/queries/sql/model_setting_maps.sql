SELECT client_id, model, map(list(setting), list(setting_value)) AS s FROM model_settings GROUP BY ALL
