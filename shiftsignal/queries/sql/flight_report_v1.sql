SELECT d.*,
       concat('baseline[', baseline_start, '→', baseline_end, ', workdays=', present_b,
              ', adj_workdays=', workdays_b, ', present=', present_b,
              ', pres=', pct_b::VARCHAR::DECIMAL(38, 2), '%] ',
              'recent[', recent_start, '→', recent_end, ', workdays=', present_r,
              ', adj_workdays=', workdays_r, ', present=', present_r,
              ', pres=', pct_r::VARCHAR::DECIMAL(38, 2), '%]',
              '; drop=', presence_drop::VARCHAR::DECIMAL(38, 2), '; short_gaps=0; streak=0',
              '; scaled=', raw_score, '×', damping::VARCHAR::DECIMAL(38, 4), '; adj=N')
           AS score_explanation
FROM described_interventions d
JOIN flight_score_v1 USING (client_id, emp_id)
JOIN analysis_windows USING (client_id)
WHERE risk_type = 'flight'
