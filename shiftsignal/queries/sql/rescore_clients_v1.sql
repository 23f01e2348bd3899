SELECT client_id, emp_id, department, emp_role,
       max(risk_score) FILTER (risk_type = 'flight') AS flight_score,
       max(risk_score) FILTER (risk_type = 'integrity') AS integrity_score,
       max(risk_score) FILTER (risk_type = 'workload') AS workload_score,
       max(intervention_id) FILTER (risk_type = 'flight') AS flight_intervention_id,
       max(intervention_id) FILTER (risk_type = 'integrity') AS integrity_intervention_id,
       max(intervention_id) FILTER (risk_type = 'workload') AS workload_intervention_id
FROM described_interventions
GROUP BY ALL
