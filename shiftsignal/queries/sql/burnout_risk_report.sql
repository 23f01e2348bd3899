SELECT * EXCLUDE (model) FROM baseline_risk_reports WHERE model = 'burnout'
