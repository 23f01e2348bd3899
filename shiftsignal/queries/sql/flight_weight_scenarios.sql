-- Every scenario is scored as a client of its own, whose id begins with the scenario's number.
WITH tunings (n, setting, config_value) AS (
    VALUES (1, 'threshold_low', '15'), (1, 'attendance_threshold_moderate', '0.05'),
           (1, 'multi_factor_threshold_pct', '0.03'), (2, 'threshold_low', '30'),
           (2, 'attendance_threshold_moderate', '0.15'), (2, 'multi_factor_threshold_pct', '0.08'),
           (3, 'w_attendance_decline', '40'), (4, 'w_absence_increase', '25'),
           (5, 'w_arrival_change', '5'), (5, 'w_departure_change', '5')
), layers AS (
    SELECT n || client_id AS client_id, config_key, config_value, 0 AS layer
    FROM risk_config, range(6) copies (n)
    UNION ALL
    SELECT n || client_id, 'flight_risk_' || setting, config_value, 1
    FROM tunings, (SELECT DISTINCT client_id FROM attendance)
), tuned_config AS MATERIALIZED (
    SELECT client_id, config_key, arg_max(config_value, layer) AS config_value FROM layers GROUP BY ALL
), copied_punches AS MATERIALIZED (
    SELECT * REPLACE (unnest(range(6)) || client_id AS client_id) FROM attendance
), copied_roster AS MATERIALIZED (
    SELECT * REPLACE (unnest(range(6)) || client_id AS client_id) FROM employees
), scored AS (
    WITH attendance AS (FROM copied_punches), employees AS (FROM copied_roster),
         risk_config AS (FROM tuned_config)
    SELECT r.client_id[1]::INT AS n, r.client_id[2:] AS client_id, risk_score, risk_type,
           first(risk_type) OVER (PARTITION BY r.client_id[2:], emp_id ORDER BY r.client_id)
               AS current_type
    FROM $flight_risk_report r
)
SELECT client_id,
       ['current', 'more_sensitive', 'less_sensitive', 'more_attendance', 'more_absence',
        'less_time'][n + 1] AS scenario,
       count(*) FILTER (risk_type = 'Low Risk') AS low_count,
       count(*) FILTER (risk_type = 'Medium Risk') AS medium_count,
       count(*) FILTER (risk_type = 'High Risk') AS high_count,
       count(*) FILTER (risk_type = 'Critical Risk') AS critical_count,
       avg(risk_score) AS avg_score, count(*) FILTER (risk_type != current_type) AS changed_level
FROM scored
GROUP BY ALL
