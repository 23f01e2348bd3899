SELECT client_id, setting, setting_value FROM model_settings WHERE model = 'burnout'
