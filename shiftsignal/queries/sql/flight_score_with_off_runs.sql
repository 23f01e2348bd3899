WITH runs AS (
    SELECT client_id, emp_id, presence_drop, coalesce(max(run_len), 0) AS max_off_run,
           count(*) FILTER (run_len <= 2)::INT AS short_gap_count_r
    FROM flight_score_v1 LEFT JOIN off_day_runs USING (client_id, emp_id)
    GROUP BY ALL
), expected AS (
    SELECT client_id, emp_id,
           count(*) FILTER (is_working = 1 AND calendar_date BETWEEN recent_start AND recent_end)::INT
               AS recent_days
    FROM weekday_pattern_calendar JOIN analysis_windows USING (client_id)
    GROUP BY ALL
)
SELECT client_id, emp_id, max_off_run, short_gap_count_r, recent_days, presence_drop,
       round(s['flight_w_drop'] * presence_drop + s['flight_w_short'] * (5 * short_gap_count_r)
             + s['flight_w_streak'] * if(max_off_run >= 3, 10, 0))::INT AS raw_score,
       if(recent_days >= s['flight_scale_min_recent_days'], raw_score,
          round(raw_score * (recent_days / s['flight_scale_min_recent_days']))::INT) AS risk_score
FROM runs JOIN expected USING (client_id, emp_id) JOIN general_settings USING (client_id)
