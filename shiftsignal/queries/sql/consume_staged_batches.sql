WITH batches AS (
    SELECT client_id, batch_id, count(*) AS staged_rows FROM attendance_staging GROUP BY ALL
), claimed AS (
    SELECT *,
           (SELECT min(request_id) FROM load_requests r
            WHERE r.entry_point = 'v2' AND r.csv_path IS NULL AND trim(r.client_id, ' ') != ''
              AND r.client_id = b.client_id AND r.batch_id = b.batch_id) AS consumed_by
    FROM batches b
)
SELECT *, if(consumed_by IS NULL, staged_rows, 0) AS remaining_rows FROM claimed
