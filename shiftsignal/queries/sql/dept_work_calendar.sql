WITH latest AS (
    SELECT DISTINCT client_id, emp_id,
           if(trim(department, ' ') = '', 'Not Reported', department) AS department
    FROM attendance
    QUALIFY rank() OVER (PARTITION BY client_id, emp_id ORDER BY event_date DESC, event_time DESC) = 1
), members AS (
    SELECT *, count(*) OVER (PARTITION BY client_id, department)::INT AS dept_active FROM latest
), counted AS (
    SELECT client_id, calendar_date, department, count(*)::INT AS dept_present, dept_active
    FROM members JOIN punch_days USING (client_id, emp_id)
    GROUP BY ALL
)
SELECT counted.*, dept_present * 100 / dept_active AS dept_coverage_pct,
       (dept_coverage_pct >= s['dept_holiday_threshold_pct'])::INT AS is_workday_dept
FROM counted JOIN general_settings USING (client_id)
