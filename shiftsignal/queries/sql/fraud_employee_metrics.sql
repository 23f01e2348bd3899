WITH recent AS (
    SELECT client_id, emp_id, sum(minutes_worked) / count(*) AS session_length,
           sum(punches)::DOUBLE AS sessions_per_day, sum(punches) / count(*) AS punches_per_day
    FROM (SELECT *, session_start::DATE AS calendar_date FROM daily_sessions)
    JOIN punch_days USING (client_id, emp_id, calendar_date)
    JOIN employee_periods USING (client_id, emp_id)
    WHERE calendar_date BETWEEN recent_start AND recent_end
    GROUP BY ALL
)
SELECT client_id, emp_id, department, emp_role, recent_days AS days_analyzed,
       door_mis_pct_r AS door_mismatch, pingpong_pct_r AS pingpong, odd_pct_r AS odd_hours,
       coalesce(session_length, 0) AS session_length,
       coalesce(sessions_per_day, 0) AS sessions_per_day,
       coalesce(punches_per_day, 0) AS punches_per_day
FROM backfill_window_metrics
JOIN model_setting_maps USING (client_id)
LEFT JOIN recent USING (client_id, emp_id)
WHERE model = 'fraud' AND recent_days >= s['min_days_analyzed']
