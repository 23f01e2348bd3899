WITH shipped AS (
    SELECT model || '_risk_' || setting AS config_key, default_value::VARCHAR AS config_value
    FROM model_defaults
    WHERE setting != 'session_length_negative_threshold'
    UNION ALL
    VALUES ('flight_risk_w_multi_factor_bonus', '5'), ('burnout_risk_w_multi_factor_bonus', '10'),
           ('fraud_risk_w_multi_factor_bonus', '5')
), merged AS MATERIALIZED (
    SELECT * FROM $seeded_config
)
SELECT client_id, config_key, as_decimal AS number_value, action
FROM (WITH risk_config AS (FROM merged) FROM $parsed_config)
