-- Reads shipped: config_key and config_value.
SELECT c.client_id, c.config_key, coalesce(s.config_value, c.config_value) AS config_value,
       if(s.config_key IS NULL, 'kept', 'updated') AS action
FROM risk_config c
LEFT JOIN shipped s ON s.config_key = c.config_key AND coalesce(c.client_id, '') = ''
UNION ALL
SELECT NULL, config_key, config_value, 'inserted'
FROM shipped
WHERE config_key NOT IN (SELECT config_key FROM risk_config WHERE coalesce(client_id, '') = '')
