SELECT client_id, emp_id, department, emp_role, coalesce(site_name, '') AS site_name,
       baseline_start, baseline_end, recent_start, recent_end,
       workdays_b AS baseline_days, workdays_r AS recent_days,
       presence_b AS pres_b, presence_r AS pres_r,
       presence_pct_b AS pres_b_norm, presence_pct_r AS pres_r_norm,
       avg_minutes_b AS avg_min_b, avg_minutes_r AS avg_min_r,
       0 AS max_off_run, 0 AS short_gap_count_r, 0::DOUBLE AS long_r, 0::DOUBLE AS late_r,
       0::DOUBLE AS odd_pct_r, 0::DOUBLE AS door_mis_pct_r, 0::DOUBLE AS pingpong_pct_r
FROM period_metrics JOIN employee_attributes USING (client_id, emp_id)
