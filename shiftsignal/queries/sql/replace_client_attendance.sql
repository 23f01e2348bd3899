WITH swapped AS (
    SELECT * FROM attendance WHERE client_id NOT IN (SELECT client_id FROM accepted_requests)
    UNION ALL BY NAME
    SELECT * FROM final_punches
)
SELECT client_id, date_trunc('month', event_date)::DATE AS month_start, count(*) AS punches,
       count(DISTINCT emp_id) AS employees, min(event_date) AS date_min,
       max(event_date) AS date_max, sum(event_time)::BIGINT AS time_sum
FROM swapped
GROUP BY ALL
