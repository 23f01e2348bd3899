WITH split AS (
    SELECT *, string_split(line, ',') AS cells FROM called_lines WHERE entry_point != 'upload'
)
SELECT request_id, client_id, line,
       CASE WHEN len(cells) >= 9 THEN cells[1:8] || [array_to_string(cells[9:], ',')] END AS t
FROM split
