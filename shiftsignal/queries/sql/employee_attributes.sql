SELECT client_id, emp_id, min(department) AS department, min(emp_role) AS emp_role,
       min(site_name) AS site_name
FROM attendance
GROUP BY ALL
