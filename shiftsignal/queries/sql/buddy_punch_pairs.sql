WITH arrivals AS (
    SELECT * FROM attendance
    QUALIFY event_time = min(event_time) OVER (PARTITION BY client_id, emp_id, event_date)
)
SELECT client_id, a.emp_id AS emp_a, b.emp_id AS emp_b,
       count(DISTINCT event_date)::INT AS together_days,
       min(event_date) AS first_day, max(event_date) AS last_day
FROM arrivals a JOIN arrivals b USING (client_id, event_date, door_id)
WHERE a.emp_id < b.emp_id AND abs(a.event_time - b.event_time) <= 10
  AND door_id != '' AND door_id NOT ILIKE '%remote%'
GROUP BY ALL
HAVING together_days >= 20
