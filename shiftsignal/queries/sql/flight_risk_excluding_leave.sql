WITH away AS (
    SELECT d.*
    FROM documented_leave_days d
    JOIN org_work_calendar c ON c.client_id = d.client_id AND calendar_date = leave_date
    WHERE is_workday = 1 AND NOT punched
), counted AS (
    SELECT client_id, emp_id,
           count(*) FILTER (leave_date BETWEEN baseline_start AND baseline_end)::INT AS leave_b,
           count(*) FILTER (leave_date BETWEEN recent_start AND recent_end)::INT AS leave_r
    FROM employee_periods LEFT JOIN away USING (client_id, emp_id)
    GROUP BY ALL
), reduced AS MATERIALIZED (
    SELECT * REPLACE (workdays_b - leave_b AS workdays_b, workdays_r - leave_r AS workdays_r)
    FROM period_metrics JOIN counted USING (client_id, emp_id)
), rescored AS (
    WITH period_metrics AS (
        SELECT * REPLACE (
            floor(presence_b / greatest(workdays_b, 1) * 100) / 100 AS presence_pct_b,
            floor(presence_r / greatest(workdays_r, 1) * 100) / 100 AS presence_pct_r,
            floor((workdays_b - presence_b) / greatest(workdays_b, 1) * 100) / 100 AS absence_pct_b,
            floor((workdays_r - presence_r) / greatest(workdays_r, 1) * 100) / 100 AS absence_pct_r)
        FROM reduced
    )
    SELECT * FROM $flight_risk_report
)
SELECT client_id, emp_id, leave_b, leave_r, r.risk_score, r.risk_type, p.risk_score AS plain_score
FROM rescored r
JOIN counted USING (client_id, emp_id)
LEFT JOIN flight_risk_report p USING (client_id, emp_id)
