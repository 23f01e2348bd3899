-- Reads raw_rows: row_no, date_hint, malformed, and the list t of nine or ten texts.
WITH trimmed AS MATERIALIZED (
    SELECT * REPLACE ([coalesce(trim(t[i], ' '), '') FOR i IN range(1, 11)] AS t) FROM raw_rows
), typed AS (
    WITH attendance_staging AS (SELECT row_no, t[3] AS t3, t[4] AS t4 FROM trimmed)
    SELECT trimmed.*, event_time,
           CASE coalesce(date_hint, 'auto')
               WHEN 'auto' THEN as_auto WHEN 'yyyy-mm-dd' THEN as_ymd
               WHEN 'mm/dd/yyyy' THEN as_mdy WHEN 'dd/mm/yyyy' THEN as_dmy
               WHEN 'dd.mm.yyyy' THEN as_dotted WHEN 'dd-mm-yyyy' THEN as_dashed END AS event_date,
           CASE WHEN t[10] = '' THEN 0
                WHEN regexp_full_match(t[10], '[+-]?\d+') THEN try_cast(t[10] AS SMALLINT)
           END::SMALLINT AS source_type
    FROM trimmed
    JOIN $parse_event_dates dates USING (row_no)
    JOIN $parse_event_times times USING (row_no)
)
SELECT *,
       CASE WHEN malformed THEN 'Malformed line'
            WHEN t[2] = '' THEN 'Missing emp_id'
            WHEN event_date IS NULL THEN 'Unparseable date'
            WHEN event_time IS NULL THEN 'Unparseable time'
            WHEN source_type IS NULL THEN 'Bad source_type'
            WHEN length(t[2]) > 50 OR list_max([length(cell) FOR cell IN t[5:9]]) > 200
                THEN 'Value too long' END AS reason
FROM typed
