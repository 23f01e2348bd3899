WITH moments AS (
    SELECT client_id, emp_id, event_date, event_time, min(door_id) AS door,
           (row_number() OVER (PARTITION BY client_id, emp_id, event_date ORDER BY event_time) - 1)
               // 2 AS session_number
    FROM attendance
    GROUP BY client_id, emp_id, event_date, event_time
), paired AS (
    SELECT client_id, emp_id, event_date, session_number, min(event_time) AS entered,
           max(event_time) AS exited, count(DISTINCT door) AS doors,
           max(if(door ILIKE '%remote%', 1, 0)) AS remote
    FROM moments
    GROUP BY ALL
)
SELECT client_id, emp_id, event_date AS work_day, count(*)::INT AS sessions_cnt,
       sum(exited // 60 - entered // 60)::INT AS minutes_sum, min(entered) // 60 * 60 AS first_in,
       max(remote) AS any_remote_day, (max(doors) = 2)::INT AS door_mismatch_day,
       (count(*) >= 3)::INT AS pingpong_day
FROM paired
GROUP BY ALL
