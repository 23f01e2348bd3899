SELECT * EXCLUDE (request_id)
FROM normalize_punches
WHERE request_id IN (SELECT request_id FROM accepted_requests WHERE is_final)
