SELECT d.*,
       concat('baseline[', baseline_start, '→', baseline_end, ', workdays=', baseline_days, '] ',
              'recent[', recent_start, '→', recent_end, ', workdays=', recent_days, '] ',
              '; long=', long_pct::VARCHAR::DECIMAL(38, 2), '% ×', s['workload_w_long'],
              '; late=', late_pct::VARCHAR::DECIMAL(38, 2), '% ×', s['workload_w_late'], '; Δavg=',
              if(s['workload_w_bonus'] = 0 OR avg_min_b + avg_min_r IS NULL, '0% → bonus=0',
                 concat(hours_change_pct::VARCHAR::DECIMAL(38, 2), '% ×', s['workload_w_bonus'])))
           AS score_explanation
FROM described_interventions d
JOIN workload_score USING (client_id, emp_id)
JOIN window_metrics USING (client_id, emp_id)
JOIN analysis_windows USING (client_id)
JOIN general_settings USING (client_id)
WHERE risk_type = 'workload'
