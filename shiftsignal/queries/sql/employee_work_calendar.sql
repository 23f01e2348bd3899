SELECT client_id, emp_id, calendar_date, (punches IS NOT NULL)::INT AS is_working,
       CASE WHEN punches IS NOT NULL THEN 'presence'
            WHEN is_workday = 0 THEN 'company_off' ELSE 'init' END AS source_reason
FROM (SELECT DISTINCT client_id, emp_id FROM attendance)
JOIN org_work_calendar USING (client_id)
LEFT JOIN punch_days USING (client_id, emp_id, calendar_date)
