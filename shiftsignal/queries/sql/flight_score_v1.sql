WITH placed AS (
    SELECT *, (calendar_date BETWEEN baseline_start AND baseline_end)::INT AS b,
           (calendar_date BETWEEN recent_start AND recent_end)::INT AS r
    FROM employee_work_calendar
    JOIN org_work_calendar USING (client_id, calendar_date)
    JOIN analysis_windows USING (client_id)
), counted AS (
    SELECT client_id, emp_id,
           sum(b * is_workday)::INT AS workdays_b, sum(r * is_workday)::INT AS workdays_r,
           sum(b * is_working)::INT AS present_b, sum(r * is_working)::INT AS present_r
    FROM placed GROUP BY ALL
)
SELECT counted.*,
       if(workdays_b = 0, 0, 100 * present_b / workdays_b) AS pct_b,
       if(workdays_r = 0, 0, 100 * present_r / workdays_r) AS pct_r,
       greatest(pct_b - pct_r, 0) AS presence_drop,
       round(s['flight_w_drop'] * presence_drop)::INT AS raw_score,
       if(present_r >= s['flight_scale_min_recent_days'], 1,
          present_r / s['flight_scale_min_recent_days']) AS damping,
       round(raw_score * damping)::INT AS risk_score
FROM counted JOIN general_settings USING (client_id)
