WITH spread AS (
    SELECT request_id, client_id, overrides.* FROM accepted_requests WHERE entry_point != 'upload'
), passed AS (
    SELECT client_id, config_key, config_value
    FROM spread UNPIVOT (config_value FOR config_key IN (COLUMNS(* EXCLUDE (request_id, client_id))))
    QUALIFY request_id = max(request_id) OVER (PARTITION BY client_id, config_key)
)
SELECT client_id, config_key, coalesce(p.config_value, c.config_value) AS config_value,
       CASE WHEN p.config_value IS NULL THEN 'kept'
            WHEN c.config_value IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM risk_config c
FULL JOIN passed p USING (client_id, config_key)
