WITH measured AS MATERIALIZED (
    SELECT client_id, emp_id, department, emp_role, door_mis_pct_r AS door_mismatch,
           pingpong_pct_r AS pingpong, odd_pct_r AS odd_hours, session_length,
           punches_per_day AS sessions_per_day
    FROM fraud_employee_metrics JOIN window_metrics USING (client_id, emp_id)
)
SELECT * FROM $fraud_risk_of_measures
