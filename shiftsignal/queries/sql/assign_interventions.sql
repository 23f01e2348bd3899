WITH scores AS (
    SELECT client_id, emp_id, 'flight' AS risk_type, risk_score FROM flight_score_v1
    UNION ALL SELECT client_id, emp_id, 'integrity', risk_score FROM integrity_score
    UNION ALL SELECT client_id, emp_id, 'workload', risk_score FROM workload_score
), judged AS (
    SELECT scores.*, risk_score < s[risk_type || '_intervention_min_score'] AS too_low
    FROM scores JOIN general_settings USING (client_id)
), banded AS (
    SELECT j.*, b.intervention_id AS band_id, b.priority
    FROM judged j
    LEFT JOIN risk_interventions b
        ON NOT too_low AND b.is_active = 1 AND b.risk_type = j.risk_type
       AND risk_score BETWEEN min_score AND max_score
    QUALIFY row_number() OVER (PARTITION BY client_id, emp_id, j.risk_type
                               ORDER BY priority, min_score, intervention_id) = 1
), chosen AS (
    SELECT client_id, emp_id, risk_type, risk_score,
           coalesce(band_id, fallback, if(too_low AND risk_type = 'flight', first_active, NULL))
               AS intervention_id,
           coalesce(priority, 99) AS priority
    FROM banded,
         (SELECT min(intervention_id) FILTER (short_text ILIKE '%no intervention needed%') AS fallback,
                 min(intervention_id) AS first_active
          FROM interventions WHERE is_active = 1)
)
SELECT chosen.*, short_text AS intervention_short, long_description AS intervention_detail
FROM chosen LEFT JOIN interventions USING (intervention_id)
