WITH everyone AS (
    SELECT client_id, emp_id, coalesce(min(work_start)::DATE, min(event_date)) AS work_start,
           max(event_date) AS last_worked
    FROM (SELECT client_id, emp_id, event_date FROM attendance
          UNION ALL BY NAME SELECT client_id, emp_id, work_start FROM employees)
    GROUP BY ALL
), missing AS (
    SELECT client_id, emp_id, unnest(['flight', 'burnout', 'fraud']) AS model FROM everyone
    EXCEPT SELECT client_id, emp_id, 'flight' FROM flight_risk_report
    EXCEPT SELECT client_id, emp_id, 'burnout' FROM burnout_risk_report
    EXCEPT SELECT client_id, emp_id, 'fraud' FROM fraud_risk_report
), closing AS (
    SELECT client_id, max(calendar_date) AS l FROM org_work_calendar WHERE is_workday = 1 GROUP BY ALL
)
SELECT client_id, emp_id, model,
       CASE WHEN last_worked IS NULL THEN 'no_punches'
            WHEN l IS NULL THEN 'no_company_workday'
            WHEN work_start > l - INTERVAL 4 MONTH THEN 'short_tenure'
            WHEN last_worked < l - INTERVAL 2 MONTH THEN 'inactive'
            WHEN workdays_b < s['min_baseline_days'] THEN 'few_baseline_days'
            ELSE 'few_recent_days' END AS reason,
       work_start, last_worked, workdays_b, workdays_r
FROM missing
JOIN everyone USING (client_id, emp_id)
LEFT JOIN closing USING (client_id)
LEFT JOIN period_metrics USING (client_id, emp_id)
LEFT JOIN model_setting_maps USING (client_id, model)
