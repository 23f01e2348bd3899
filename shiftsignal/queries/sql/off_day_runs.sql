WITH days AS (
    SELECT client_id, emp_id, calendar_date, is_working = 1 AND punches IS NULL AS is_off
    FROM weekday_pattern_calendar
    JOIN analysis_windows USING (client_id)
    LEFT JOIN punch_days USING (client_id, emp_id, calendar_date)
    WHERE calendar_date BETWEEN recent_start AND recent_end
), numbered AS (
    SELECT *, sum((NOT is_off)::INT) OVER (PARTITION BY client_id, emp_id ORDER BY calendar_date) AS breaks
    FROM days
)
SELECT client_id, emp_id, min(calendar_date) AS run_start, max(calendar_date) AS run_end,
       count(*)::INT AS run_len
FROM numbered
WHERE is_off
GROUP BY client_id, emp_id, breaks
