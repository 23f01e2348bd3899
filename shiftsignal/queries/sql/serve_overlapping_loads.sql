SELECT request_id, client_id, status,
       coalesce(accepted, 0) AS rows_loaded, coalesce(rejected, 0) AS rows_rejected,
       1::BIGINT AS times_logged, (status = 'ok')::BIGINT AS times_finished
FROM validate_load_requests
LEFT JOIN (
    SELECT request_id, count(*) - count(reason) AS accepted, count(reason) AS rejected
    FROM judged_called_rows GROUP BY ALL
) USING (request_id)
