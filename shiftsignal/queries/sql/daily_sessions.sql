WITH earliest AS (
    SELECT * FROM attendance
    QUALIFY row_number() OVER (PARTITION BY client_id, emp_id, event_date
                               ORDER BY event_time, door_id NULLS FIRST) = 1
), latest AS (
    SELECT * FROM attendance
    QUALIFY row_number() OVER (PARTITION BY client_id, emp_id, event_date
                               ORDER BY event_time DESC, door_id DESC NULLS LAST) = 1
)
SELECT client_id, emp_id,
       event_date + to_minutes(e.event_time // 60) AS session_start,
       event_date + to_minutes(l.event_time // 60) AS session_end,
       date_diff('minute', session_start, session_end)::INT AS minutes_worked,
       e.door_id AS in_door, l.door_id AS out_door,
       if(e.door_id ILIKE '%remote%' OR l.door_id ILIKE '%remote%', 1, 0) AS any_remote
FROM earliest e
JOIN latest l USING (client_id, emp_id, event_date)
