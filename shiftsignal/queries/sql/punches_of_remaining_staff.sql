SELECT * FROM attendance
ANTI JOIN (SELECT * FROM emp_outcomes WHERE left_company = 1) USING (client_id, emp_id)
