WITH dates AS (
    SELECT client_id, count(DISTINCT emp_id)::INT AS active_emp,
           unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM attendance
    GROUP BY client_id
), counted AS (
    SELECT client_id, calendar_date, count(emp_id)::INT AS present_emp, active_emp
    FROM dates LEFT JOIN punch_days USING (client_id, calendar_date)
    GROUP BY ALL
)
SELECT counted.*, present_emp * 100 / active_emp AS coverage_pct,
       (coverage_pct >= s['calendar_work_threshold_pct'])::INT AS is_workday,
       dayname(calendar_date) AS day_of_week, 'auto' AS detection_method
FROM counted JOIN general_settings USING (client_id)
