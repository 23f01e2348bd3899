-- Reads measured: each employee's department, role and five measures.
WITH fraud_employee_metrics AS (FROM measured)
SELECT measured.*, peer_group_type, peer_group_size, risk_score, risk_type
FROM measured
JOIN $fraud_peer_zscores z USING (client_id, emp_id)
JOIN $fraud_risk_report r USING (client_id, emp_id)
WHERE metric = 'pingpong'
