WITH pairs AS (
    SELECT client_id, if(newer.risk_score IS NULL, NULL, older.risk_score) AS a, newer.risk_score AS b
    FROM flight_score_v1 older LEFT JOIN flight_risk_report newer USING (client_id, emp_id)
)
SELECT client_id, count(*) AS v1_employees, count(b) AS compared, avg(a) AS mean_v1, avg(b) AS mean_v2,
       avg(abs(a - b)) AS mean_abs_diff, max(abs(a - b)) AS max_abs_diff,
       CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 THEN round(corr(a, b), 9) END
           AS correlation
FROM pairs
GROUP BY ALL
