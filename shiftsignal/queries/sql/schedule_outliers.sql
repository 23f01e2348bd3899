WITH fraud_measure_values AS (
    SELECT client_id, emp_id, department, emp_role, unnest(['arrival', 'departure']) AS metric,
           unnest([avg_arrival_r, avg_departure_r]) AS metric_value
    FROM fraud_employee_metrics JOIN period_metrics USING (client_id, emp_id)
    WHERE punches_per_day > 0
)
SELECT client_id, emp_id,
       max(metric_value) FILTER (metric = 'arrival') AS avg_arrival_r,
       max(metric_value) FILTER (metric = 'departure') AS avg_departure_r,
       peer_group_type, peer_group_size,
       max(zscore) FILTER (metric = 'arrival') AS arrival_z,
       max(zscore) FILTER (metric = 'departure') AS departure_z,
       max(abs(zscore)) >= 2 AS is_outlier
FROM $fraud_peer_zscores
GROUP BY ALL
