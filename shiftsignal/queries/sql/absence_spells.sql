WITH spells AS (
    SELECT client_id, emp_id, min(leave_date) AS spell_start, max(leave_date) AS spell_end,
           (count(*) FILTER (holiday))::INT AS holiday_days,
           (count(*) FILTER (NOT holiday))::INT AS personal_days, open_ended
    FROM missed_days GROUP BY client_id, emp_id, last_worked, open_ended
)
SELECT spells.*,
       CASE WHEN personal_days = 0 THEN 'holiday'
            WHEN personal_days <= s['sick_max_block_days'] THEN 'sick'
            WHEN personal_days >= s['pto_min_block_days'] THEN 'leave_block'
            ELSE 'unclear' END AS spell_type
FROM spells JOIN general_settings USING (client_id)
