SELECT *,
       CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS INT) END AS as_integer,
       CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS as_decimal,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') AND text[:4] != '0000'
            THEN try_cast(text AS DATE) END AS as_date
FROM (SELECT *, trim(config_value, ' ') AS text FROM risk_config)
