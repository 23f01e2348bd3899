-- Reads wanted: client_id, config_key, policy, is_integer and default_value.
WITH found AS (
    SELECT w.*, own.config_key IS NOT NULL AS has_own,
           if(is_integer, own.as_integer, own.as_decimal) AS own_value,
           if(is_integer, shared.as_integer, shared.as_decimal) AS shared_value
    FROM wanted w
    LEFT JOIN parsed_config own ON own.client_id = w.client_id AND own.config_key = w.config_key
    LEFT JOIN parsed_config shared ON shared.client_id IS NULL AND shared.config_key = w.config_key
)
SELECT *,
       CASE WHEN own_value IS NOT NULL THEN 'client'
            WHEN shared_value IS NULL OR policy = 'client_only' THEN 'default'
            WHEN policy = 'ordered' AND has_own THEN 'default'
            ELSE 'global' END AS origin,
       CASE origin WHEN 'client' THEN own_value WHEN 'global' THEN shared_value
                   ELSE default_value::DOUBLE END AS setting_value
FROM found
