WITH days AS MATERIALIZED (
    SELECT p.*, is_workday, coalesce(is_working = 1 AND NOT punched, false) AS excused,
           calendar_date BETWEEN baseline_start AND baseline_end AS b,
           calendar_date BETWEEN recent_start AND recent_end AS r
    FROM weekday_pattern_calendar p
    JOIN org_work_calendar USING (client_id, calendar_date)
    JOIN analysis_windows USING (client_id)
    LEFT JOIN (SELECT *, leave_date AS calendar_date FROM documented_leave_days)
        USING (client_id, emp_id, calendar_date)
), due AS (
    SELECT client_id, emp_id,
           count(*) FILTER (b AND is_workday = 1 AND NOT excused) AS due_b,
           count(*) FILTER (r AND is_workday = 1 AND NOT excused) AS due_r
    FROM days GROUP BY ALL
), runs AS (
    WITH weekday_pattern_calendar AS (
        SELECT * REPLACE (if(excused, 0, is_working) AS is_working) FROM days
    )
    SELECT client_id, emp_id, max(run_len) AS longest, count(*) FILTER (run_len <= 2) AS short
    FROM $off_day_runs GROUP BY ALL
)
SELECT client_id, emp_id,
       100 * pres_b / greatest(expected_b - leave_b, 1) AS pres_b_norm_adj,
       100 * pres_r / greatest(expected_r - leave_r, 1) AS pres_r_norm_adj,
       coalesce(longest, 0) AS max_off_run_adj, coalesce(short, 0)::INT AS short_gap_count_r_adj,
       if(leave_r > 0 AND (due_r = 0 OR leave_r = expected_r), 0,
          greatest(0, if(due_b = 0, 0, 100 * present_b / due_b)
                      - if(due_r = 0, 0, 100 * present_r / due_r))) AS presence_drop,
       round(round(s['flight_w_drop'] * presence_drop
                   + s['flight_w_short'] * (5 * short_gap_count_r_adj)
                   + s['flight_w_streak'] * if(max_off_run_adj >= 3, 10, 0))
             * if(expected_r - leave_r >= s['flight_scale_min_recent_days'], 1,
                  (expected_r - leave_r) / s['flight_scale_min_recent_days']))::INT AS risk_score
FROM leave_adjusted_presence
JOIN window_metrics USING (client_id, emp_id)
JOIN due USING (client_id, emp_id)
LEFT JOIN runs USING (client_id, emp_id)
JOIN general_settings USING (client_id)
