WITH known AS (
    SELECT name AS config_key, policy, if(is_integer, 'int', 'double') AS kind
    FROM general_defaults WHERE name != 'usual_weekday_pct'
    UNION ALL
    SELECT model || '_risk_' || setting, 'chain', if(is_integer, 'int', 'double') FROM model_defaults
    UNION ALL
    SELECT config_key, policy, 'double' FROM conversion_defaults
    UNION ALL
    SELECT unnest(['baseline_start', 'baseline_end', 'recent_start', 'recent_end']), 'ordered', 'date'
)
SELECT client_id, config_key, config_value,
       CASE WHEN kind IS NULL THEN 'no job reads this key'
            WHEN client_id IS NULL AND policy = 'client_only' THEN 'only read per client'
            WHEN kind = 'int' AND as_integer IS NULL OR kind = 'double' AND as_decimal IS NULL
                 OR kind = 'date' AND as_date IS NULL THEN 'not a valid ' || kind END AS problem,
       if(config_key = 'calendar_work_threshold_pct' AND as_decimal IS NOT NULL,
          'company calendar', 'every job') AS ignored_by
FROM parsed_config LEFT JOIN known USING (config_key)
WHERE problem IS NOT NULL
