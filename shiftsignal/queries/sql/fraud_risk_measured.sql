WITH recent AS (
    SELECT client_id, emp_id,
           sum(door_mismatch_day) * 100 / count(*) AS door_mismatch,
           sum(pingpong_day) * 100 / count(*) AS pingpong,
           sum(any_remote_day) * 100 / count(*) AS odd_hours,
           sum(minutes_sum) / count(*) AS session_length,
           sum(sessions_cnt) / count(*) AS sessions_per_day
    FROM paired_session_days JOIN employee_periods USING (client_id, emp_id)
    WHERE work_day BETWEEN recent_start AND recent_end
    GROUP BY ALL
), measured AS MATERIALIZED (
    SELECT client_id, emp_id, department, emp_role,
           coalesce(r.door_mismatch, 0) AS door_mismatch, coalesce(r.pingpong, 0) AS pingpong,
           coalesce(r.odd_hours, 0) AS odd_hours, coalesce(r.session_length, 0) AS session_length,
           coalesce(r.sessions_per_day, 0) AS sessions_per_day
    FROM fraud_employee_metrics LEFT JOIN recent r USING (client_id, emp_id)
)
SELECT * FROM $fraud_risk_of_measures
