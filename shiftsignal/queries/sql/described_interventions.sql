SELECT client_id, emp_id, latest.department, latest.emp_role, coalesce(site_name, '') AS site_name,
       risk_score, risk_type, intervention_id, intervention_short, intervention_detail, priority
FROM assign_interventions
JOIN employee_latest_attributes latest USING (client_id, emp_id)
JOIN employee_attributes USING (client_id, emp_id)
