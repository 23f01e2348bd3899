SELECT d.*,
       concat('baseline[', baseline_start, '→', baseline_end, ', workdays=', baseline_days,
              ', adj_workdays=', baseline_days, ', present=', pres_b,
              ', pres=', a.pres_b_norm::VARCHAR::DECIMAL(38, 2), '%] ',
              'recent[', recent_start, '→', recent_end, ', workdays=', recent_days,
              ', adj_workdays=', recent_days, ', present=', pres_r,
              ', pres=', a.pres_r_norm::VARCHAR::DECIMAL(38, 2), '%] ',
              '; odd=', odd_pct::VARCHAR::DECIMAL(38, 2), '% ×', s['integrity_w_odd'],
              '; doors=', door_pct::VARCHAR::DECIMAL(38, 2), '% ×', s['integrity_w_door'],
              '; ping=', ping_pct::VARCHAR::DECIMAL(38, 2), '% ×', s['integrity_w_ping'],
              '; total=', d.risk_score) AS score_explanation
FROM described_interventions d
JOIN integrity_score USING (client_id, emp_id)
JOIN window_metrics USING (client_id, emp_id)
JOIN adjusted_presence a USING (client_id, emp_id)
JOIN analysis_windows USING (client_id)
JOIN general_settings USING (client_id)
WHERE risk_type = 'integrity' AND generation = 'v1'
