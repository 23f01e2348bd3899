-- The weekday pattern reads the calendar threshold under its own rules, and so under its own name.
SELECT *
FROM (VALUES ('calendar_work_threshold_pct', 'chain', true, 50),
             ('usual_weekday_pct', 'ordered', false, 50),
             ('dept_holiday_threshold_pct', 'ordered', true, 25),
             ('baseline_months', 'ordered', true, 9),
             ('recent_months', 'ordered', true, 3),
             ('holiday_coverage_threshold_pct', 'chain', true, 15),
             ('pto_min_block_days', 'chain', true, 5),
             ('sick_max_block_days', 'chain', true, 3),
             ('flight_w_drop', 'chain', false, 0.7),
             ('flight_w_short', 'chain', false, 0.1),
             ('flight_w_streak', 'chain', false, 0.2),
             ('flight_scale_min_recent_days', 'chain', true, 10),
             ('flight_intervention_min_score', 'chain', true, 15),
             ('integrity_w_odd', 'client_only', false, 0.5),
             ('integrity_w_door', 'client_only', false, 0.3),
             ('integrity_w_ping', 'client_only', false, 0.2),
             ('integrity_intervention_min_score', 'client_only', true, 10),
             ('workload_w_long', 'client_only', false, 0.6),
             ('workload_w_late', 'client_only', false, 0.4),
             ('workload_w_bonus', 'client_only', false, 0),
             ('workload_intervention_min_score', 'client_only', true, 10)
     ) keys (name, policy, is_integer, default_value)
