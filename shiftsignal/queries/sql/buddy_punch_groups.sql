WITH RECURSIVE links AS (
    SELECT client_id, emp_a AS emp_id, emp_b AS other FROM buddy_punch_pairs
    UNION ALL
    SELECT client_id, emp_b, emp_a FROM buddy_punch_pairs
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.client_id, r.emp_id, l.other
    FROM reach r JOIN links l ON l.client_id = r.client_id AND l.emp_id = r.other
)
SELECT client_id, emp_id, min(other) AS group_id, count(*)::INT AS group_size,
       count(linked)::INT AS partners
FROM reach LEFT JOIN (SELECT *, true AS linked FROM links) USING (client_id, emp_id, other)
GROUP BY ALL
