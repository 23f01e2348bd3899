-- What both generations make of each client's punches, as counts and totals.
WITH figures AS (
    SELECT client_id, 1 AS session, minutes_worked FROM daily_sessions
    UNION ALL BY NAME SELECT client_id, is_workday FROM org_work_calendar
    UNION ALL BY NAME SELECT client_id, 1 AS eligible FROM employee_periods
    UNION ALL BY NAME SELECT client_id, risk_score AS flight_v1 FROM flight_score_v1
    UNION ALL BY NAME SELECT client_id, risk_score AS integrity FROM integrity_score
    UNION ALL BY NAME SELECT client_id, risk_score AS workload FROM workload_score
    UNION ALL BY NAME SELECT client_id, risk_score AS flight FROM flight_risk_report
    UNION ALL BY NAME SELECT client_id, risk_score AS burnout FROM burnout_risk_report
    UNION ALL BY NAME SELECT client_id, risk_score AS fraud FROM fraud_risk_report
)
SELECT client_id, count(session) AS sessions, sum(minutes_worked) AS minutes_total,
       sum(is_workday) AS workdays, count(eligible) AS eligible_employees,
       count(flight_v1) AS scored_employees, sum(flight_v1) AS flight_v1_sum,
       sum(integrity) AS integrity_sum, sum(workload) AS workload_sum,
       count(flight) AS flight_rows, sum(flight) AS flight_sum, sum(burnout) AS burnout_sum,
       sum(fraud) AS fraud_sum
FROM figures
GROUP BY ALL
