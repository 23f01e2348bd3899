SELECT client_id,
       CASE grouping(department, emp_role) WHEN 0 THEN 'dept_role' WHEN 1 THEN 'dept_only'
                                           ELSE 'client_wide' END AS peer_group_type,
       department, emp_role, metric, count(*)::INT AS group_size, avg(metric_value) AS peer_mean,
       stddev_samp(metric_value) * (count(DISTINCT metric_value) > 1)::INT AS peer_std
FROM fraud_measure_values
GROUP BY client_id, metric, ROLLUP (department, emp_role)
