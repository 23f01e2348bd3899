WITH texts AS (
    SELECT row_no, trim(t3, ' ') AS text FROM attendance_staging
), shaped AS (
    SELECT row_no,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') AND text[:4] != '0000'
                THEN text END AS year_first,
           CASE WHEN regexp_full_match(text, '\d\d?[-./]\d\d?[-./]\d{4}') AND text[-4:] != '0000'
                THEN text END AS year_last
    FROM texts
)
SELECT row_no,
       try_strptime(year_first, '%Y-%m-%d')::DATE AS as_ymd,
       try_strptime(year_last, '%m/%d/%Y')::DATE AS as_mdy,
       try_strptime(year_last, '%d/%m/%Y')::DATE AS as_dmy,
       try_strptime(year_last, '%d.%m.%Y')::DATE AS as_dotted,
       try_strptime(year_last, '%d-%m-%Y')::DATE AS as_dashed,
       coalesce(as_ymd, as_mdy, as_dmy, as_dotted, as_dashed) AS as_auto
FROM shaped
