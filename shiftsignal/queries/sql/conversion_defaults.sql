SELECT name, 'fraud_risk_percentile_' || name AS config_key, 'chain' AS policy,
       false AS is_integer, default_value::DOUBLE AS default_value
FROM (VALUES ('base', 50), ('slope', 20),
             ('z_1', 0.5), ('z_2', 1), ('z_3', 1.5), ('z_4', 2), ('z_5', 2.5), ('z_6', 3),
             ('value_1', 69.1), ('value_2', 84.1), ('value_3', 93.3),
             ('value_4', 97.7), ('value_5', 99.4), ('value_6', 100)
     ) keys (name, default_value)
