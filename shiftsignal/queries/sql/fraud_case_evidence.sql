WITH arrivals AS (
    SELECT * FROM attendance
    QUALIFY event_time = min(event_time) OVER (PARTITION BY client_id, emp_id, event_date)
), together AS (
    SELECT DISTINCT client_id, a.emp_id, event_date AS work_day, true AS with_partner
    FROM arrivals a JOIN arrivals b USING (client_id, event_date, door_id)
    JOIN buddy_punch_pairs USING (client_id)
    WHERE emp_a = least(a.emp_id, b.emp_id) AND emp_b = greatest(a.emp_id, b.emp_id)
      AND abs(a.event_time - b.event_time) <= 10 AND door_id != '' AND door_id NOT ILIKE '%remote%'
), times AS (
    SELECT client_id, emp_id, event_date AS work_day,
           string_agg((TIME '00:00' + to_seconds(event_time))::VARCHAR, ',' ORDER BY event_time)
               AS punch_times
    FROM (SELECT DISTINCT client_id, emp_id, event_date, event_time FROM attendance) GROUP BY ALL
), days AS MATERIALIZED (
    SELECT *, list_filter([if(door_mismatch_day = 1, 'door_mismatch', NULL),
                           if(pingpong_day = 1, 'pingpong', NULL),
                           if(any_remote_day = 1, 'remote', NULL),
                           if(minutes_sum < 60, 'short_day', NULL),
                           if(minutes_sum > 720, 'long_day', NULL),
                           if(with_partner, 'shared_arrival', NULL)],
                          lambda f: f IS NOT NULL) AS findings
    FROM paired_session_days
    JOIN fraud_risk_measured USING (client_id, emp_id)
    LEFT JOIN together USING (client_id, emp_id, work_day)
), cases AS (
    SELECT *, unnest(findings) AS finding
    FROM days JOIN employee_periods USING (client_id, emp_id)
    JOIN times USING (client_id, emp_id, work_day)
    WHERE risk_type != 'Low Risk' AND work_day BETWEEN recent_start AND recent_end
)
SELECT c.client_id, c.emp_id, c.work_day, finding, c.risk_score, c.risk_type, c.sessions_cnt,
       c.minutes_sum, punch_times, count(p.emp_id)::INT AS peers_present,
       (count(*) FILTER (list_contains(p.findings, finding)))::INT AS peers_alike
FROM cases c
LEFT JOIN days p
    ON p.client_id = c.client_id AND p.work_day = c.work_day AND p.emp_id != c.emp_id
   AND (c.peer_group_type = 'client_wide' OR p.department = c.department)
   AND (c.peer_group_type != 'dept_role' OR p.emp_role = c.emp_role)
GROUP BY ALL
