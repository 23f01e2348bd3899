WITH shipped (config_key, config_value) AS (VALUES
    ('calendar_work_threshold_pct', '30'), ('short_session_minutes', '180'),
    ('odd_min_minutes', '10'), ('odd_max_minutes', '60'), ('long_day_minutes', '600'),
    ('late_start_hhmm', '10:00'), ('flight_w_drop', '0.70'), ('flight_w_short', '0.10'),
    ('flight_w_streak', '0.20'), ('flight_scale_min_recent_days', '10'),
    ('flight_intervention_min_score', '15'), ('integrity_w_odd', '0.50'),
    ('integrity_w_door', '0.30'), ('integrity_w_ping', '0.20'), ('workload_w_long', '0.60'),
    ('workload_w_late', '0.40'), ('workload_bonus_points', '5'), ('workload_bonus_delta_pct', '10'),
    ('integrity_intervention_min_score', '15'), ('workload_intervention_min_score', '15'),
    ('window_baseline_pct', '70'), ('recent_min_days', '20'), ('recent_max_days', '45'),
    ('holiday_coverage_threshold_pct', '15'), ('dept_holiday_threshold_pct', '25'),
    ('pto_min_block_days', '5'), ('sick_max_block_days', '3'), ('baseline_months', '9'),
    ('recent_months', '3'), ('baseline_min_days', '15')
)
SELECT * FROM $seeded_config
