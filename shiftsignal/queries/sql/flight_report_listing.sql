SELECT 'Flight Risk' AS report_name, client_id, recent_end AS asof_date, emp_id, department,
       emp_role AS role, risk_score AS flight_score, score_explanation AS reasons,
       intervention_short AS intervention,
       concat(baseline_start, ' to ', baseline_end) AS baseline_range,
       concat(recent_start, ' to ', recent_end) AS recent_range
FROM flight_report_v1 JOIN analysis_windows USING (client_id)
