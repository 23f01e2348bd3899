WITH days AS (
    SELECT client_id, emp_id, workdays_r, presence_pct_r, calendar_date, is_working,
           sum(1 - is_working) OVER (PARTITION BY client_id, emp_id ORDER BY calendar_date) AS rests
    FROM period_metrics JOIN employee_work_calendar USING (client_id, emp_id)
    WHERE workdays_r >= 60 AND presence_pct_r > 0.9
      AND calendar_date BETWEEN recent_start AND recent_end
)
SELECT client_id, emp_id, workdays_r, presence_pct_r, count(*)::INT AS longest_streak,
       min(calendar_date) AS streak_start
FROM days
WHERE is_working = 1
GROUP BY client_id, emp_id, workdays_r, presence_pct_r, rests
QUALIFY row_number() OVER (PARTITION BY client_id, emp_id ORDER BY longest_streak DESC, streak_start) = 1
