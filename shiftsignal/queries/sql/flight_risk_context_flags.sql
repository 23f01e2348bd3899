WITH roles AS (
    SELECT client_id, emp_id, event_date,
           first(trim(emp_role, ' ') ORDER BY event_time, trim(emp_role, ' ')) AS new_role
    FROM attendance WHERE trim(emp_role, ' ') != '' GROUP BY ALL
), steps AS (
    SELECT *, lag(new_role) OVER (PARTITION BY client_id, emp_id ORDER BY event_date) AS previous_role
    FROM roles
), changes AS (
    SELECT steps.* FROM steps JOIN employee_periods USING (client_id, emp_id)
    WHERE new_role != previous_role AND event_date BETWEEN recent_start AND recent_end
    QUALIFY event_date = max(event_date) OVER (PARTITION BY client_id, emp_id)
), ill AS (
    SELECT client_id, emp_id, count(*) AS days
    FROM (SELECT *, leave_date AS calendar_date FROM documented_leave_days)
    JOIN org_work_calendar USING (client_id, calendar_date)
    JOIN employee_periods USING (client_id, emp_id)
    WHERE is_workday = 1 AND NOT punched AND description ILIKE '%illness%'
      AND leave_date BETWEEN recent_start AND recent_end
    GROUP BY ALL
)
SELECT client_id, emp_id, risk_score, risk_type, event_date IS NOT NULL AS recent_role_change,
       event_date AS role_changed_on, previous_role, new_role, days IS NOT NULL AS medical_leave,
       coalesce(days, 0)::INT AS medical_days, absence_r
FROM flight_risk_report
JOIN period_metrics USING (client_id, emp_id)
LEFT JOIN changes USING (client_id, emp_id)
LEFT JOIN ill USING (client_id, emp_id)
