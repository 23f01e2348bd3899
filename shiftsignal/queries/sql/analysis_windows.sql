WITH observed AS (
    SELECT client_id, min(event_date) AS first_date, max(event_date) AS last_date
    FROM attendance GROUP BY ALL
), applying AS (
    SELECT o.*, c.config_key, c.as_date
    FROM observed o
    LEFT JOIN parsed_config c ON c.client_id = o.client_id OR c.client_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY o.client_id, config_key ORDER BY c.client_id NULLS LAST) = 1
), configured AS (
    SELECT client_id, first_date, last_date,
           max(as_date) FILTER (config_key = 'baseline_start') AS set_baseline_start,
           max(as_date) FILTER (config_key = 'baseline_end') AS set_baseline_end,
           max(as_date) FILTER (config_key = 'recent_start') AS set_recent_start,
           max(as_date) FILTER (config_key = 'recent_end') AS set_recent_end
    FROM applying GROUP BY ALL
), derived AS (
    SELECT client_id, coalesce(set_recent_end, last_date) AS recent_end,
           coalesce(set_recent_start, recent_end - 60) AS recent_start,
           coalesce(set_baseline_end, recent_start - 1) AS baseline_end,
           coalesce(set_baseline_start, first_date) AS baseline_start
    FROM configured
)
SELECT client_id, baseline_start, baseline_end, recent_start, recent_end FROM derived
