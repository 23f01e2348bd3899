WITH wanted AS (
    SELECT *, model || '_risk_' || setting AS config_key, 'chain' AS policy
    FROM model_defaults, (SELECT DISTINCT client_id FROM attendance)
), resolved AS (
    SELECT * FROM $resolved_settings
), weights AS (
    SELECT client_id, model,
           list_reduce(list(setting_value ORDER BY place), lambda a, b: a + b) AS total
    FROM resolved
    WHERE starts_with(setting, 'w_')
    GROUP BY ALL
)
SELECT client_id, model, setting,
       if(starts_with(setting, 'w_') AND total > 0, setting_value * 100 / total, setting_value)
           AS setting_value
FROM resolved JOIN weights USING (client_id, model)
