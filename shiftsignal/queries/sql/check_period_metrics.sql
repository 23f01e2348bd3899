WITH fields AS (
    SELECT client_id,
           unnest(['emp_id', 'recent_start', 'workdays_r', 'presence_r', 'presence_pct_r',
                   'presence_pct_b', 'absence_pct_r', 'absence_pct_b']) AS field_name,
           unnest([emp_id, recent_start::VARCHAR]) AS text,
           unnest([NULL, NULL, workdays_r, presence_r, presence_pct_r,
                   presence_pct_b, absence_pct_r, absence_pct_b]) AS number
    FROM period_metrics
)
SELECT client_id, field_name, count(*) AS total_rows,
       count(*) - count(text) - count(number) AS null_count,
       count(*) FILTER (field_name LIKE '%pct%' AND number NOT BETWEEN 0 AND 1) AS out_of_range,
       min(number) AS min_value, max(number) AS max_value, null_count + out_of_range = 0 AS passed
FROM fields
GROUP BY client_id, field_name
