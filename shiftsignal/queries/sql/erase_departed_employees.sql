WITH attendance AS (FROM punches_of_remaining_staff)
SELECT * FROM $rescore_clients_v2
