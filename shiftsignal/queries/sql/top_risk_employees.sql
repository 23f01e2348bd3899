SELECT client_id, model,
       row_number() OVER (PARTITION BY client_id, model ORDER BY risk_score DESC, emp_id)::INT
           AS risk_rank,
       emp_id, department, emp_role, site_name, risk_score, risk_type
FROM all_risk_reports
QUALIFY risk_rank <= 20
