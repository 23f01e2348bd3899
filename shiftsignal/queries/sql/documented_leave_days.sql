WITH covered AS (
    SELECT client_id, emp_id, calendar_date, min(absence_code) AS absence_code
    FROM absence
    JOIN org_work_calendar USING (client_id)
    LEFT JOIN client_absence_type USING (client_id, client_absence_code)
    WHERE calendar_date BETWEEN from_date::DATE AND to_date::DATE
    GROUP BY ALL
)
SELECT client_id, emp_id, calendar_date AS leave_date, absence_code,
       (SELECT min(description) FROM absence_type t WHERE t.absence_code = c.absence_code)
           AS description,
       punches IS NOT NULL AS punched
FROM covered c LEFT JOIN punch_days USING (client_id, emp_id, calendar_date)
