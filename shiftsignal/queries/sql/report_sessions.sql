SELECT 'Sessions' AS report_name, client_id, session_start::DATE AS work_day, emp_id, department,
       emp_role, site_name, session_start, session_end, minutes_worked, in_door, out_door, any_remote
FROM daily_sessions
JOIN employee_attributes USING (client_id, emp_id)
