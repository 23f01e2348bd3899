SELECT * FROM attendance WHERE event_date >= (SELECT max(event_date) - 365 FROM attendance)
