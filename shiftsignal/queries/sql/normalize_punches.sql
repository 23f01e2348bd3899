SELECT request_id, client_id, t[2] AS emp_id, event_date, event_time, t[5] AS site_name,
       t[6] AS department, t[7] AS emp_role, t[8] AS badge_id, t[9] AS door_id, source_type
FROM judged_called_rows
WHERE reason IS NULL
