SELECT client_id, emp_id, model, h.as_of, department, h.risk_score, h.risk_type,
       p.risk_type AS previous_type
FROM risk_score_history h
JOIN employee_attributes USING (client_id, emp_id)
LEFT JOIN (SELECT * REPLACE (months_back - 1 AS months_back) FROM risk_score_history) p
    USING (client_id, emp_id, model, months_back)
WHERE h.months_back <= 4 AND h.risk_type IN ('High Risk', 'Critical Risk')
  AND coalesce(p.risk_type, '') NOT IN (h.risk_type, 'Critical Risk')
