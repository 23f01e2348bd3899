WITH numbered AS (
    SELECT csv_path, regexp_replace(line_text, '\r\z', '') AS line,
           row_number() OVER (PARTITION BY csv_path ORDER BY line_id) AS line_number
    FROM csv_lines
)
SELECT request_id, client_id, entry_point, upload_batch, line
FROM accepted_requests
JOIN numbered USING (csv_path)
WHERE (line_number > 1 OR has_header = false) AND line != ''
