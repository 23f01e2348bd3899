WITH scaled AS (
    SELECT *, if(bool_or(odd_pct_r > 1 OR door_mis_pct_r > 1 OR pingpong_pct_r > 1)
                     OVER (PARTITION BY client_id), 1, 100) AS rate_scale
    FROM window_metrics
)
SELECT client_id, emp_id, rate_scale, odd_pct_r * rate_scale AS odd_pct,
       door_mis_pct_r * rate_scale AS door_pct, pingpong_pct_r * rate_scale AS ping_pct,
       round(odd_pct * s['integrity_w_odd'] + door_pct * s['integrity_w_door']
             + ping_pct * s['integrity_w_ping'])::INT AS risk_score
FROM scaled JOIN general_settings USING (client_id)
