SELECT client_id, month_start, count(*) AS punches, count(DISTINCT employee) AS active_emp
FROM (SELECT client_id, date_trunc('month', event_date)::DATE AS month_start,
             [client_id, emp_id] AS employee
      FROM attendance)
GROUP BY CUBE (client_id, month_start)
HAVING punches > 0
