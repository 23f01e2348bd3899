WITH placed AS (
    SELECT *, session_start::DATE BETWEEN baseline_start AND baseline_end AS in_baseline,
           session_start::DATE BETWEEN recent_start AND recent_end AS in_recent,
           in_baseline AND session_start::DATE <= recent_end AS b,
           in_recent AND session_start::DATE >= baseline_start AS r
    FROM daily_sessions JOIN analysis_windows USING (client_id)
)
SELECT client_id, emp_id,
       count(*) FILTER (in_baseline)::INT AS baseline_days,
       count(*) FILTER (in_recent)::INT AS recent_days,
       count(*) FILTER (b)::INT AS pres_b, count(*) FILTER (r)::INT AS pres_r,
       sum(minutes_worked) FILTER (b) / pres_b AS avg_min_b,
       sum(minutes_worked) FILTER (r) / pres_r AS avg_min_r,
       pres_b * 100 / greatest(baseline_days, 1) AS pres_b_norm,
       pres_r * 100 / greatest(recent_days, 1) AS pres_r_norm,
       count(*) FILTER (r AND minutes_worked >= 540) * 100 / greatest(pres_r, 1) AS long_r,
       count(*) FILTER (r AND session_start::TIME > '09:30') * 100 / greatest(pres_r, 1) AS late_r,
       count(*) FILTER (r AND any_remote = 1) * 100 / greatest(pres_r, 1) AS odd_pct_r,
       count(*) FILTER (r AND in_door != out_door) * 100 / greatest(pres_r, 1) AS door_mis_pct_r,
       0::DOUBLE AS pingpong_pct_r, 0 AS max_off_run, 0 AS short_gap_count_r
FROM placed
GROUP BY client_id, emp_id
