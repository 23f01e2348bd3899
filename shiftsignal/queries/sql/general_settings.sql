-- One map s per client.
WITH wanted AS (
    SELECT *, if(name = 'usual_weekday_pct', 'calendar_work_threshold_pct', name) AS config_key
    FROM general_defaults, (SELECT DISTINCT client_id FROM attendance)
)
SELECT client_id, map(list(name), list(setting_value)) AS s FROM $resolved_settings GROUP BY ALL
