WITH stored AS (
    SELECT client_id, 'attendance' AS table_name FROM attendance
    UNION ALL SELECT client_id, 'sessions' FROM daily_sessions
    UNION ALL SELECT client_id, 'org_calendar' FROM org_work_calendar
    UNION ALL SELECT client_id, 'dept_calendar' FROM dept_work_calendar
    UNION ALL SELECT client_id, 'employee_calendar' FROM employee_work_calendar
    UNION ALL SELECT client_id, unnest(['window_metrics', 'period_metrics']) FROM period_metrics
    UNION ALL SELECT client_id, 'fraud_metrics' FROM fraud_risk_report
    UNION ALL SELECT client_id, model || '_report' FROM all_risk_reports
)
SELECT client_id, table_name, count(*) AS stored_rows
FROM stored ANTI JOIN accepted_requests USING (client_id)
GROUP BY ALL
