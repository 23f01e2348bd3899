WITH sized AS (
    SELECT client_id,
           (SELECT count(*) FROM org_work_calendar t WHERE t.client_id = c.client_id) AS calendar_rows,
           (SELECT count(*) FROM daily_sessions t WHERE t.client_id = c.client_id) AS session_rows,
           (SELECT count(*) FROM employee_work_calendar t WHERE t.client_id = c.client_id)
               AS employee_calendar_rows,
           (SELECT max(calendar_date) FROM org_work_calendar t
            WHERE t.client_id = c.client_id AND is_workday = 1) AS last_company_workday
    FROM (SELECT client_id FROM attendance UNION SELECT client_id FROM employees) c
)
SELECT s.*, last_company_workday IS NOT NULL AS ready, count(emp_id) AS eligible_employees,
       min(work_start) AS earliest_work_start, max(last_worked) AS latest_workday
FROM sized s
LEFT JOIN employee_periods p
    ON p.client_id = s.client_id AND work_start <= last_company_workday - INTERVAL 6 MONTH
GROUP BY ALL
