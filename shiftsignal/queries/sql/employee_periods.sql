WITH closing AS (
    SELECT client_id, max(calendar_date) AS l FROM org_work_calendar WHERE is_workday = 1 GROUP BY ALL
), tenures AS (
    SELECT client_id, emp_id, coalesce(min(work_start)::DATE, min(calendar_date)) AS work_start,
           max(calendar_date) AS last_worked
    FROM punch_days LEFT JOIN employees USING (client_id, emp_id)
    GROUP BY ALL
), eligible AS (
    SELECT *, s['recent_months']::INT AS r, s['baseline_months']::INT + r AS b_plus_r,
           date_diff('month', work_start, l) >= b_plus_r AS full_history,
           (l - to_months(if(full_history, r, 2)))::DATE AS recent_start
    FROM tenures JOIN closing USING (client_id) JOIN general_settings USING (client_id)
    WHERE work_start <= l - INTERVAL 4 MONTH AND last_worked >= l - INTERVAL 2 MONTH
)
SELECT client_id, emp_id, work_start, last_worked, full_history,
       if(full_history, (l - to_months(b_plus_r))::DATE, work_start) AS baseline_start,
       recent_start - 1 AS baseline_end, recent_start, l AS recent_end
FROM eligible
