SELECT request_id, client_id, reason,
       CASE WHEN malformed THEN line
            ELSE client_id || ',' || array_to_string(t[2:9], ',')
                 || if(entry_point = 'v1', '', ',' || if(t[10] = '', '0', t[10])) END AS raw_line
FROM judged_called_rows
WHERE reason IS NOT NULL
