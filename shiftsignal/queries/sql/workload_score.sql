WITH scaled AS (
    SELECT *, if(bool_or(long_r > 1 OR late_r > 1) OVER (PARTITION BY client_id), 1, 100) AS rate_scale
    FROM window_metrics
)
SELECT client_id, emp_id, rate_scale, long_r * rate_scale AS long_pct, late_r * rate_scale AS late_pct,
       coalesce((avg_min_r - avg_min_b) * 100 / nullif(avg_min_b, 0), 0) AS hours_change_pct,
       round(long_pct * s['workload_w_long'] + late_pct * s['workload_w_late']
             + hours_change_pct * s['workload_w_bonus'])::INT AS risk_score
FROM scaled JOIN general_settings USING (client_id)
