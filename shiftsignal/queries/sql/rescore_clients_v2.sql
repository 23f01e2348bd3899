SELECT client_id, emp_id, a.department, a.emp_role,
       f.risk_score AS flight_score, f.risk_type AS flight_level,
       b.risk_score AS burnout_score, b.risk_type AS burnout_level,
       p.risk_score AS fraud_score, p.risk_type AS fraud_level
FROM employee_periods
JOIN employee_attributes a USING (client_id, emp_id)
LEFT JOIN flight_risk_report f USING (client_id, emp_id)
LEFT JOIN burnout_risk_report b USING (client_id, emp_id)
LEFT JOIN fraud_risk_report p USING (client_id, emp_id)
