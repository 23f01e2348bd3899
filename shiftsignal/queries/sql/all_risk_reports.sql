SELECT * FROM baseline_risk_reports
UNION ALL BY NAME
SELECT 'fraud' AS model, * FROM fraud_risk_report
