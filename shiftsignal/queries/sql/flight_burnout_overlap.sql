SELECT client_id, emp_id, f.department, f.risk_score AS flight_score, f.risk_type AS flight_level,
       b.risk_score AS burnout_score, b.risk_type AS burnout_level, presence_change, hours_change
FROM flight_risk_report f
JOIN burnout_risk_report b USING (client_id, emp_id)
JOIN behaviour_changes USING (client_id, emp_id)
WHERE f.risk_type IN ('High Risk', 'Critical Risk') AND b.risk_type IN ('High Risk', 'Critical Risk')
