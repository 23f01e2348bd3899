SELECT r.*, v.is_final,
       CASE WHEN entry_point = 'upload'
            THEN md5(concat_ws('|', request_id, r.client_id, csv_path))::UUID::VARCHAR
       END AS upload_batch
FROM load_requests r
JOIN validate_load_requests v USING (request_id)
WHERE status = 'ok'
