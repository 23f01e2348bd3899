SELECT client_id, emp_id, event_date AS calendar_date, count(*) AS punches FROM attendance GROUP BY ALL
