WITH gathered AS (
    SELECT request_id, line, t FROM plain_file_rows
    UNION ALL
    SELECT request_id, line, t FROM quoted_file_rows
    UNION ALL
    SELECT request_id, NULL, [t1, t2, t3, t4, t5, t6, t7, t8, t9, t10]
    FROM accepted_requests JOIN attendance_staging USING (client_id, batch_id)
), raw_rows AS (
    SELECT row_number() OVER () AS row_no, request_id, client_id, entry_point, date_hint, line, t,
           t IS NULL AS malformed
    FROM gathered JOIN accepted_requests USING (request_id)
)
SELECT * FROM $judged_raw_rows
