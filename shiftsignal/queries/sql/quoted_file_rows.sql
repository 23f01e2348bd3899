WITH split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS cells,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){9,}') AS well_formed
    FROM called_lines
    WHERE entry_point = 'upload'
)
SELECT request_id, client_id, upload_batch, line,
       CASE WHEN well_formed
            THEN [if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell) FOR cell IN cells[1:9]]
       END AS t
FROM split
