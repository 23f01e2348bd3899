WITH views AS (
    SELECT client_id, model, risk_type, risk_score,
           unnest(['department', 'emp_role', 'site_name', 'all']) AS dimension,
           unnest([department, emp_role, site_name, NULL]) AS dimension_value
    FROM all_risk_reports
)
SELECT client_id, model, dimension, dimension_value, risk_type, count(*) AS employees,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY client_id, model, dimension, dimension_value)
           AS share_pct,
       avg(risk_score) AS avg_score, max(risk_score) AS max_score
FROM views
GROUP BY client_id, model, dimension, dimension_value, risk_type
