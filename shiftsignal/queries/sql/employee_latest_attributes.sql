WITH cleaned AS (
    SELECT client_id, emp_id,
           coalesce(nullif(trim(department, ' '), ''), 'Not Reported') AS department,
           coalesce(nullif(trim(emp_role, ' '), ''), 'Not Reported') AS emp_role,
           event_date AS last_date, event_time AS last_time
    FROM attendance
)
SELECT * FROM cleaned
QUALIFY row_number() OVER (PARTITION BY client_id, emp_id
                           ORDER BY last_date DESC, last_time DESC, department DESC, emp_role DESC) = 1
