SELECT client_id, emp_id, department, emp_role, metric, metric_value
FROM fraud_employee_metrics
UNPIVOT (metric_value FOR metric IN (door_mismatch, pingpong, odd_hours, session_length, sessions_per_day))
