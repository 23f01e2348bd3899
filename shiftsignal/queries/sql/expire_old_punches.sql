WITH attendance AS (FROM punches_of_last_year)
SELECT * FROM $rescore_clients_v2
