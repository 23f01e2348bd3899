WITH days AS (
    SELECT *, calendar_date BETWEEN baseline_start AND baseline_end AS b,
           calendar_date BETWEEN recent_start AND recent_end AS r,
           epoch(session_start::TIME) AS arrival, epoch(session_end::TIME) AS departure
    FROM employee_periods
    JOIN org_work_calendar USING (client_id)
    LEFT JOIN (SELECT *, session_start::DATE AS calendar_date FROM daily_sessions)
        USING (client_id, emp_id, calendar_date)
)
SELECT client_id, emp_id, baseline_start, baseline_end, recent_start, recent_end,
       count(*) FILTER (b AND is_workday = 1)::INT AS workdays_b,
       count(*) FILTER (r AND is_workday = 1)::INT AS workdays_r,
       count(arrival) FILTER (b AND is_workday = 1)::INT AS presence_b,
       count(arrival) FILTER (r AND is_workday = 1)::INT AS presence_r,
       workdays_b - presence_b AS absence_b, workdays_r - presence_r AS absence_r,
       count(arrival) FILTER (b AND is_workday = 0)::INT AS non_workday_presence_b,
       count(arrival) FILTER (r AND is_workday = 0)::INT AS non_workday_presence_r,
       floor(presence_b / greatest(workdays_b, 1) * 100) / 100 AS presence_pct_b,
       floor(presence_r / greatest(workdays_r, 1) * 100) / 100 AS presence_pct_r,
       floor(absence_b / greatest(workdays_b, 1) * 100) / 100 AS absence_pct_b,
       floor(absence_r / greatest(workdays_r, 1) * 100) / 100 AS absence_pct_r,
       coalesce(floor(sum(minutes_worked) FILTER (b) / count(arrival) FILTER (b) * 100) / 100, 0)
           AS avg_minutes_b,
       coalesce(floor(sum(minutes_worked) FILTER (r) / count(arrival) FILTER (r) * 100) / 100, 0)
           AS avg_minutes_r,
       coalesce(floor(avg(arrival) FILTER (b)), 0)::INT AS avg_arrival_b,
       coalesce(floor(avg(arrival) FILTER (r)), 0)::INT AS avg_arrival_r,
       coalesce(floor(avg(departure) FILTER (b)), 0)::INT AS avg_departure_b,
       coalesce(floor(avg(departure) FILTER (r)), 0)::INT AS avg_departure_r
FROM days
GROUP BY client_id, emp_id, baseline_start, baseline_end, recent_start, recent_end
