WITH sized AS (
    SELECT r.*,
           (SELECT count(*) FROM csv_lines l WHERE l.csv_path = r.csv_path)
           + (SELECT count(*) FROM attendance_staging s
              WHERE s.batch_id = r.batch_id AND s.client_id = r.client_id) AS source_rows
    FROM load_requests r
), screened AS (
    SELECT *,
           CASE WHEN coalesce(trim(client_id, ' '), '') = '' THEN 'missing_client'
                WHEN entry_point NOT IN ('v1', 'v2', 'upload') THEN 'unknown_entry'
                WHEN csv_path IS NOT NULL AND batch_id IS NOT NULL THEN 'two_sources'
                WHEN csv_path IS NULL AND (entry_point != 'v2' OR batch_id IS NULL) THEN 'no_source'
                WHEN source_rows = 0 THEN 'empty_source' END AS refusal
    FROM sized
), judged AS (
    SELECT *,
           CASE WHEN refusal IS NOT NULL THEN refusal
                WHEN EXISTS (SELECT 1 FROM screened e
                             WHERE e.refusal IS NULL AND e.request_id < r.request_id
                               AND e.client_id = r.client_id AND e.batch_id = r.batch_id)
                    THEN 'batch_consumed'
                ELSE 'ok' END AS status
    FROM screened r
)
SELECT request_id, client_id, source_rows, status,
       status = 'ok' AND request_id = max(request_id) OVER (PARTITION BY client_id, status) AS is_final
FROM judged
