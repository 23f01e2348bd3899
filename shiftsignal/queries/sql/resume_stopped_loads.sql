SELECT client_id, request_id, entry_point, loaded_rows, rejected_rows,
       if(entry_point = 'v1', scored_employees, flight_rows) AS flight_rows,
       if(entry_point = 'v1', flight_v1_sum, flight_sum) AS flight_sum,
       if(entry_point = 'v1', workload_sum, burnout_sum) AS burnout_sum,
       if(entry_point = 'v1', integrity_sum, fraud_sum) AS fraud_sum
FROM loaded_clients
