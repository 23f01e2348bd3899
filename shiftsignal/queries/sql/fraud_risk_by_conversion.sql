WITH zscores AS MATERIALIZED (
    WITH fraud_employee_metrics AS (FROM fraud_risk_measured)
    SELECT * FROM $fraud_peer_zscores
), chosen AS (
    WITH wanted AS (FROM conversion_defaults, (SELECT DISTINCT client_id FROM attendance))
    SELECT client_id, map(list(name), list(setting_value)) AS c FROM $resolved_settings GROUP BY ALL
), converted AS (
    -- The normal probability by Simpson's rule, on 2,000 strips from 0 to the z-score.
    SELECT *, least(zscore, 8) / 2000 AS strip, (conversion = 'strict')::INT AS strict,
           list_max([n FOR n IN range(1, 7) IF zscore >= c['z_' || n] + strict]) AS step,
           CASE WHEN zscore <= 0 THEN peer_percentile
                WHEN conversion = 'normal' THEN round(100 * (0.5 + strip / 3 / sqrt(2 * pi()) * list_sum(
                    [if(i % 2000 = 0, 1, 2 + 2 * (i % 2)) * exp(-pow(i * strip, 2) / 2)
                     FOR i IN range(2001)])), 1)
                WHEN conversion != 'linear' AND step IS NOT NULL THEN c['value_' || step]
                ELSE (1 - strict) * c['base'] + c['slope'] * zscore END AS unlimited
    FROM zscores JOIN chosen USING (client_id),
         unnest(['linear', 'stepped', 'strict', 'normal']) names (conversion)
), gathered AS (
    SELECT client_id, emp_id, conversion,
           map(list(metric), list(least(100, greatest(0, unlimited)))) AS p
    FROM converted GROUP BY ALL
), rescored AS (
    SELECT *, ['door_mismatch', 'pingpong', 'odd_hours', 'session_length', 'sessions_per_day'] AS five,
           len([m FOR m IN five[:3] IF p[m] >= s['multi_factor_threshold_percentile']]) AS striking,
           least(100, round(list_reduce([p[m] * s['w_' || m] / 100 FOR m IN five], lambda a, b: a + b)
                            + coalesce(s['multi_factor_bonus_' || striking], 0)))::INT AS score,
           CASE WHEN score >= s['threshold_high'] THEN 'Critical Risk'
                WHEN score >= s['threshold_medium'] THEN 'High Risk'
                WHEN score >= s['threshold_low'] THEN 'Medium Risk' ELSE 'Low Risk' END AS new_level
    FROM gathered JOIN model_setting_maps USING (client_id)
    WHERE model = 'fraud'
)
SELECT client_id, emp_id, conversion, score AS risk_score, new_level AS risk_type,
       m.risk_score AS plain_score, new_level != m.risk_type AS level_changed
FROM rescored JOIN fraud_risk_measured m USING (client_id, emp_id)
