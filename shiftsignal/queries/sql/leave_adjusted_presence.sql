WITH days AS (
    SELECT client_id, emp_id, is_working = 1 AS expected, punches IS NOT NULL AS present,
           expected AND punched = false AS on_leave,
           calendar_date BETWEEN baseline_start AND baseline_end AS b,
           calendar_date BETWEEN recent_start AND recent_end AS r
    FROM weekday_pattern_calendar
    JOIN analysis_windows USING (client_id)
    LEFT JOIN punch_days USING (client_id, emp_id, calendar_date)
    LEFT JOIN (SELECT *, leave_date AS calendar_date FROM documented_leave_days)
        USING (client_id, emp_id, calendar_date)
)
SELECT client_id, emp_id,
       count(*) FILTER (b AND expected)::INT AS expected_b,
       count(*) FILTER (r AND expected)::INT AS expected_r,
       count(*) FILTER (b AND present)::INT AS present_b,
       count(*) FILTER (r AND present)::INT AS present_r,
       count(*) FILTER (b AND on_leave)::INT AS leave_b,
       count(*) FILTER (r AND on_leave)::INT AS leave_r,
       100 * present_b / greatest(expected_b - leave_b, 1) AS adjusted_pct_b,
       100 * present_r / greatest(expected_r - leave_r, 1) AS adjusted_pct_r
FROM days
GROUP BY client_id, emp_id
