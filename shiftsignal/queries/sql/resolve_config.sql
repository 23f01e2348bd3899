WITH wanted AS (
    SELECT *
    FROM (SELECT client_id FROM attendance UNION SELECT client_id FROM risk_config),
         (VALUES ('calendar_work_threshold_pct', true, 50), ('dept_holiday_threshold_pct', true, 25),
                 ('baseline_months', true, 9), ('recent_months', true, 3),
                 ('flight_w_drop', false, 0.7), ('flight_w_streak', false, 0.2),
                 ('integrity_w_odd', false, 0.5), ('integrity_w_door', false, 0.3),
                 ('workload_w_long', false, 0.6)) keys (config_key, is_integer, default_value),
         (VALUES ('chain'), ('ordered'), ('client_only')) policies (policy)
    WHERE client_id IS NOT NULL
)
SELECT client_id, config_key, policy, setting_value, origin FROM $resolved_settings
