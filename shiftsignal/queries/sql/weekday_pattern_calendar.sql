WITH shares AS (
    SELECT *, sum(is_working) OVER same_weekday * 100 / count(*) OVER same_weekday AS share
    FROM employee_work_calendar
    WINDOW same_weekday AS (PARTITION BY client_id, emp_id, dayofweek(calendar_date))
)
SELECT client_id, emp_id, calendar_date,
       if(share >= s['usual_weekday_pct'], 1, is_working) AS is_working,
       if(share >= s['usual_weekday_pct'] AND source_reason = 'init',
          'baseline_weekday_pattern', source_reason) AS source_reason
FROM shares JOIN general_settings USING (client_id)
