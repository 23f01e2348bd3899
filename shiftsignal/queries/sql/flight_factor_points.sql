SELECT client_id, emp_id,
       least(greatest(-presence_change, 0), 1) * s['w_attendance_decline']
           * CASE WHEN -presence_change > s['attendance_threshold_critical']
                      THEN s['attendance_mult_critical']
                  WHEN -presence_change > s['attendance_threshold_high'] THEN s['attendance_mult_high']
                  WHEN -presence_change > s['attendance_threshold_moderate']
                      THEN s['attendance_mult_moderate']
                  ELSE 1 END AS attendance_pts,
       least(greatest(absence_change, 0), 1) * s['w_absence_increase']
           * CASE WHEN absence_change > s['absence_threshold_critical'] THEN s['absence_mult_critical']
                  WHEN absence_change > s['absence_threshold_high'] THEN s['absence_mult_high']
                  ELSE 1 END AS absence_pts,
       least(greatest(-hours_change, 0), 1) * s['w_hours_decline'] AS hours_pts,
       least(greatest(arrival_change / 60, 0), 1) * s['w_arrival_change'] AS arrival_pts,
       least(greatest(-departure_change / 60, 0), 1) * s['w_departure_change'] AS departure_pts,
       least(greatest(non_workday_change / 5, 0), 1) * s['w_non_workday_change'] AS non_workday_pts,
       (-presence_change > s['multi_factor_threshold_pct'])::INT
           + (-hours_change > s['multi_factor_threshold_pct'])::INT
           + (arrival_change > s['multi_factor_threshold_arrival_min'])::INT
           + (-departure_change > s['multi_factor_threshold_departure_min'])::INT AS factor_count,
       coalesce(s['multi_factor_bonus_' || factor_count], 0) AS bonus_pts
FROM behaviour_changes JOIN model_setting_maps USING (client_id)
WHERE model = 'flight' AND workdays_b >= s['min_baseline_days'] AND workdays_r >= s['min_recent_days']
