WITH written (table_name, incomplete, stray) AS (
    SELECT 'sessions', session_start IS NULL OR session_end IS NULL,
           minutes_worked NOT BETWEEN 0 AND 1440
    FROM daily_sessions
    UNION ALL
    SELECT 'org_calendar', calendar_date IS NULL OR is_workday IS NULL,
           coverage_pct NOT BETWEEN 0 AND 100
    FROM org_work_calendar
    UNION ALL
    SELECT 'dept_calendar', is_workday_dept IS NULL, dept_coverage_pct NOT BETWEEN 0 AND 100
    FROM dept_work_calendar
    UNION ALL
    SELECT 'employee_calendar', is_working IS NULL, false FROM employee_work_calendar
    UNION ALL
    SELECT 'window_metrics', pres_b + pres_r + pres_b_norm + pres_r_norm IS NULL, false
    FROM backfill_window_metrics
    UNION ALL
    SELECT 'period_metrics',
           recent_start IS NULL OR workdays_r + presence_r IS NULL OR list_count(fractions) < 4,
           list_min(fractions) < 0 OR list_max(fractions) > 1
    FROM (SELECT *, [presence_pct_r, presence_pct_b, absence_pct_r, absence_pct_b] AS fractions
          FROM period_metrics)
    UNION ALL
    SELECT 'fraud_metrics', risk_score IS NULL, risk_score NOT BETWEEN 0 AND 100
    FROM fraud_risk_report
    UNION ALL
    SELECT model || '_report', risk_score IS NULL OR risk_type IS NULL,
           risk_score NOT BETWEEN 0 AND 100
    FROM all_risk_reports
), stages AS (
    SELECT unnest(['sessions', 'org_calendar', 'dept_calendar', 'employee_calendar',
                   'window_metrics', 'period_metrics', 'fraud_metrics',
                   'flight_report', 'burnout_report', 'fraud_report']) AS table_name
), counted AS (
    SELECT table_name, count(incomplete) AS rows_written,
           count(*) FILTER (incomplete) AS incomplete_rows, count(*) FILTER (stray) AS stray_rows
    FROM stages LEFT JOIN written USING (table_name)
    GROUP BY ALL
)
SELECT *, if(rows_written = 0 OR incomplete_rows + stray_rows > 0, 'warning', 'ok') AS status,
       CASE WHEN rows_written = 0 THEN 'No row was written'
            WHEN incomplete_rows > 0 THEN 'Some rows lack a required value'
            WHEN stray_rows > 0 THEN 'Some values are out of range' END AS reason
FROM counted
