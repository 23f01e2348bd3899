WITH cut_punches AS MATERIALIZED (
    SELECT * FROM attendance
    QUALIFY event_date <= max(event_date) OVER (PARTITION BY client_id) - INTERVAL 1 MONTH
), earlier_fraud AS (
    WITH attendance AS (FROM cut_punches)
    SELECT client_id, emp_id, 'fraud' AS model, risk_score AS previous_score FROM $fraud_risk_report
), earlier AS (
    SELECT client_id, emp_id, model, previous_score FROM risk_trend UNION ALL FROM earlier_fraud
), dashboard AS (
    SELECT *, CASE WHEN previous_score IS NULL THEN 'new'
                   WHEN risk_score > previous_score THEN 'increasing'
                   WHEN risk_score < previous_score THEN 'decreasing' ELSE 'stable' END AS trend
    FROM (SELECT 'flight' AS model, * FROM flight_risk_report
          UNION ALL SELECT 'burnout', * FROM burnout_risk_report
          UNION ALL SELECT 'fraud', * FROM fraud_risk_report)
    LEFT JOIN earlier USING (client_id, emp_id, model)
)
SELECT listing, client_id, model, emp_id,
       (row_number() OVER (PARTITION BY listing, client_id, model
                           ORDER BY risk_score DESC, emp_id))::INT AS list_rank,
       department, emp_role, site_name, risk_score, risk_type, previous_score, trend
FROM dashboard, unnest(['all', 'escalating', 'team', 'site']) names (listing)
WHERE CASE listing
    WHEN 'escalating' THEN risk_type IN ('High Risk', 'Critical Risk') AND trend = 'increasing'
    WHEN 'team' THEN department IN ('Assembly', 'Logistics') AND emp_role = 'Associate'
    WHEN 'site' THEN site_name IN ('Annex', '')
    ELSE true END
