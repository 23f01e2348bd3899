-- Every as-of date is scored as a client of its own, whose id begins with its months_back.
WITH snapshots AS MATERIALIZED (
    SELECT client_id, months_back::INT AS months_back,
           (max(event_date) - to_months(months_back::INT))::DATE AS as_of
    FROM attendance, range(6) months (months_back)
    GROUP BY client_id, months.months_back
), cut_punches AS MATERIALIZED (
    SELECT a.* REPLACE (months_back || a.client_id AS client_id)
    FROM attendance a JOIN snapshots USING (client_id)
    WHERE event_date <= as_of
), copied_roster AS MATERIALIZED (
    SELECT e.* REPLACE (n || client_id AS client_id) FROM employees e, range(6) months (n)
), copied_config AS MATERIALIZED (
    SELECT DISTINCT c.* REPLACE (n || client_id AS client_id) FROM risk_config c, range(6) months (n)
), scored AS (
    WITH attendance AS (FROM cut_punches), employees AS (FROM copied_roster),
         risk_config AS (FROM copied_config)
    SELECT client_id[1]::INT AS months_back, * REPLACE (client_id[2:] AS client_id)
    FROM $baseline_risk_reports
)
SELECT client_id, emp_id, model, months_back, as_of, risk_score, risk_type
FROM scored JOIN snapshots USING (client_id, months_back)
