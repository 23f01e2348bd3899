SELECT client_id, emp_id, model, h.risk_score, p.risk_score AS previous_score,
       h.risk_score - p.risk_score AS score_change,
       CASE sign(score_change) WHEN 1 THEN 'increasing' WHEN -1 THEN 'decreasing'
                               WHEN 0 THEN 'stable' ELSE 'new' END AS trend
FROM risk_score_history h
LEFT JOIN (FROM risk_score_history WHERE months_back = 1) p USING (client_id, emp_id, model)
WHERE h.months_back = 0
