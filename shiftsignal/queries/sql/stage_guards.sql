WITH produced AS (
    SELECT client_id, 'attendance' AS name FROM attendance
    UNION ALL SELECT client_id, 'daily_sessions' FROM daily_sessions
    UNION ALL SELECT client_id, 'org_work_calendar' FROM org_work_calendar
    UNION ALL SELECT client_id, 'employee_work_calendar' FROM employee_work_calendar
    UNION ALL SELECT client_id, 'window_metrics' FROM window_metrics
    UNION ALL SELECT client_id, 'period_metrics' FROM period_metrics
    UNION ALL SELECT client_id, model || '_risk_report' FROM all_risk_reports
), sizes AS (
    SELECT client_id, name, count(*) AS n FROM produced WHERE trim(client_id, ' ') != '' GROUP BY ALL
), stages (stage, source) AS (
    VALUES ('daily_sessions', 'attendance'), ('org_work_calendar', 'daily_sessions'),
           ('employee_work_calendar', 'daily_sessions'), ('window_metrics', 'employee_work_calendar'),
           ('period_metrics', 'org_work_calendar'), ('flight_risk_report', 'period_metrics'),
           ('burnout_risk_report', 'period_metrics'), ('fraud_risk_report', 'period_metrics')
), clients AS (
    SELECT client_id FROM attendance
    UNION SELECT client_id FROM employees
    UNION SELECT client_id FROM risk_config WHERE client_id IS NOT NULL
)
SELECT c.client_id, stage, coalesce(i.n, 0) AS rows_in, coalesce(o.n, 0) AS rows_out,
       CASE WHEN rows_in = 0 THEN 'error' WHEN rows_out = 0 THEN 'warning' ELSE 'ok' END AS status,
       CASE WHEN trim(c.client_id, ' ') = '' THEN 'The client id is blank'
            WHEN status = 'error' THEN 'The client has no rows in ' || source
            WHEN status = 'warning' THEN 'No row of ' || source || ' qualified' END AS reason
FROM (FROM clients, stages) c
LEFT JOIN sizes i ON i.client_id = c.client_id AND i.name = source
LEFT JOIN sizes o ON o.client_id = c.client_id AND o.name = stage
