WITH stored AS (
    SELECT 'v1' AS generation, * FROM window_metrics JOIN analysis_windows USING (client_id)
    UNION ALL BY NAME
    SELECT 'v2' AS generation, * FROM backfill_window_metrics
)
SELECT generation, client_id, emp_id,
       count(*) FILTER (calendar_date BETWEEN baseline_start AND baseline_end)::INT AS denom_b,
       if(denom_b = 0, 0, count(*) FILTER (calendar_date BETWEEN recent_start AND recent_end))::INT
           AS denom_r,
       if(denom_b = 0, 0, 100 * pres_b / denom_b) AS pres_b_norm,
       if(denom_r = 0, 0, 100 * pres_r / denom_r) AS pres_r_norm
FROM stored JOIN punch_days USING (client_id, emp_id)
GROUP BY generation, client_id, emp_id, pres_b, pres_r
