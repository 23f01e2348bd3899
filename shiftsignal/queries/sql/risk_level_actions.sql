WITH scores AS (
    SELECT 'flight' AS model, * FROM flight_risk_report
    UNION ALL SELECT 'burnout', * FROM burnout_risk_report
    UNION ALL SELECT 'fraud', * FROM fraud_risk_report
), advice (model, risk_type, action) AS (VALUES
    ('flight', 'Medium Risk', 'Review monthly, check-in with manager'),
    ('flight', 'High Risk', 'Weekly review, proactive intervention recommended'),
    ('flight', 'Critical Risk', 'Immediate attention, retention conversation recommended'),
    ('burnout', 'Medium Risk', 'Monthly check-ins, workload review'),
    ('burnout', 'High Risk', 'Weekly check-ins, workload reduction, wellness support'),
    ('burnout', 'Critical Risk',
     'Immediate intervention, mandatory time off consideration, HR/manager involvement'),
    ('fraud', 'Medium Risk', 'Monthly review, investigate patterns'),
    ('fraud', 'High Risk', 'Weekly review, detailed investigation'),
    ('fraud', 'Critical Risk', 'Immediate investigation, potential disciplinary action')
)
SELECT client_id, emp_id, model, department, risk_score, risk_type,
       coalesce(action, 'Monitor quarterly') AS recommended_action,
       (recent_end + CASE risk_type WHEN 'Low Risk' THEN INTERVAL 3 MONTH
                                    WHEN 'Medium Risk' THEN INTERVAL 1 MONTH
                                    WHEN 'High Risk' THEN INTERVAL 7 DAY
                                    ELSE INTERVAL 0 DAY END)::DATE AS review_due
FROM scores JOIN employee_periods USING (client_id, emp_id) LEFT JOIN advice USING (model, risk_type)
