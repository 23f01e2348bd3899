WITH matched AS (
    SELECT row_no,
           regexp_extract(
               trim(t4, ' '), '\A(\d\d?):(\d\d?)(?::(\d\d?)(?:\.(\d{1,7}))?)?(?: ?([AaPp])[Mm])?\z',
               ['h', 'm', 's', 'fraction', 'half']) AS p
    FROM attendance_staging
), parts AS (
    SELECT row_no, try_cast(p.h AS INT) AS h, try_cast(p.m AS INT) AS m,
           coalesce(try_cast(p.s AS INT), 0) AS s,
           if(p.fraction >= '5', 1, 0) AS carry, coalesce(upper(p.half), '') AS half
    FROM matched
)
SELECT row_no,
       CASE WHEN m <= 59 AND s <= 59 AND if(half = '', h <= 23, h BETWEEN 1 AND 12)
            THEN least(86399, 3600 * CASE half WHEN '' THEN h WHEN 'A' THEN h % 12
                                               ELSE h % 12 + 12 END + 60 * m + s + carry)
       END AS event_time
FROM parts
