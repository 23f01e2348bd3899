WITH known AS (
    SELECT model, client_id, emp_id, risk_score, risk_type,
           max(if(model = 'flight', left_company, burnout_case)) AS label
    FROM baseline_risk_reports JOIN emp_outcomes USING (client_id, emp_id)
    GROUP BY ALL
    HAVING label IS NOT NULL
), ordering AS (
    SELECT model, avg((sign(p.risk_score - n.risk_score) + 1) / 2) AS auc
    FROM known p JOIN known n USING (model)
    WHERE p.label = 1 AND n.label = 0
    GROUP BY ALL
), cuts AS (
    SELECT *
    FROM (VALUES ('flight'), ('burnout')) models (model),
         (VALUES (['Medium Risk', 'High Risk', 'Critical Risk']), (['High Risk', 'Critical Risk']),
                 (['Critical Risk'])) cut (levels)
)
SELECT model, levels[1] AS min_level, count(label) AS labelled,
       count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (list_contains(levels, risk_type)) AS flagged,
       count(*) FILTER (list_contains(levels, risk_type) AND label = 1) AS hits,
       hits / nullif(flagged, 0) AS hit_rate, hits / nullif(positives, 0) AS recall, auc
FROM cuts LEFT JOIN known USING (model) LEFT JOIN ordering USING (model)
GROUP BY model, levels, auc
