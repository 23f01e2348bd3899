WITH placed AS (
    SELECT *, (work_day BETWEEN greatest(recent_start, baseline_start) AND recent_end)::INT AS r
    FROM paired_session_days JOIN analysis_windows USING (client_id)
), window_metrics AS (
    SELECT client_id, emp_id,
           sum(r * any_remote_day) * 100 / greatest(sum(r), 1) AS odd_pct_r,
           sum(r * door_mismatch_day) * 100 / greatest(sum(r), 1) AS door_mis_pct_r,
           sum(r * pingpong_day) * 100 / greatest(sum(r), 1) AS pingpong_pct_r
    FROM placed GROUP BY ALL
)
SELECT * FROM $integrity_score
