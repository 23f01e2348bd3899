WITH came AS (
    SELECT DISTINCT client_id, emp_id, event_date FROM attendance
), weekdays AS (
    SELECT client_id, emp_id, isodow(event_date) AS weekday, count(*) AS punched
    FROM came GROUP BY ALL
), usual AS (
    SELECT * FROM weekdays QUALIFY 2 * punched >= max(punched) OVER (PARTITION BY client_id, emp_id)
), gaps AS (
    SELECT client_id, emp_id, event_date AS last_worked,
           lead(event_date) OVER (PARTITION BY client_id, emp_id ORDER BY event_date) AS back_on
    FROM came
)
SELECT client_id, emp_id, calendar_date AS leave_date, last_worked, back_on IS NULL AS open_ended,
       coverage_pct < s['holiday_coverage_threshold_pct'] AS holiday
FROM gaps
JOIN org_work_calendar USING (client_id)
JOIN usual USING (client_id, emp_id)
JOIN general_settings USING (client_id)
WHERE calendar_date > last_worked AND calendar_date < coalesce(back_on, DATE '9999-12-31')
  AND isodow(calendar_date) = weekday
