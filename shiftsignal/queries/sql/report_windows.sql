SELECT 'Window' AS report_name, client_id, emp_id, latest.department, latest.emp_role, site_name,
       baseline_start, baseline_end, baseline_days, recent_start, recent_end, recent_days
FROM window_metrics
JOIN analysis_windows USING (client_id)
JOIN employee_latest_attributes latest USING (client_id, emp_id)
JOIN employee_attributes USING (client_id, emp_id)
