-- Each loaded client's last call, and its totals under the new punches and settings.
WITH totals AS (
    WITH attendance AS (FROM final_punches), risk_config AS (FROM upsert_config_overrides)
    SELECT * FROM $client_totals
), zero_filled AS (
    SELECT client_id, coalesce(COLUMNS(* EXCLUDE (client_id)), 0)::BIGINT
    FROM (SELECT DISTINCT client_id FROM accepted_requests) LEFT JOIN totals USING (client_id)
)
SELECT z.*, request_id, entry_point, upload_batch,
       (SELECT count(*) FROM accepted_requests t WHERE t.client_id = r.client_id) AS loads,
       (SELECT count(t) FROM quoted_file_rows q WHERE q.request_id = r.request_id) AS staged_rows,
       (SELECT count(*) FROM final_punches t WHERE t.client_id = r.client_id) AS loaded_rows,
       (SELECT count(*) FROM quarantine_bad_punches t WHERE t.request_id = r.request_id)
           AS rejected_rows,
       (SELECT min(event_date) FROM final_punches t WHERE t.client_id = r.client_id) AS date_min,
       (SELECT max(event_date) FROM final_punches t WHERE t.client_id = r.client_id) AS date_max
FROM accepted_requests r JOIN zero_filled z USING (client_id)
WHERE is_final
