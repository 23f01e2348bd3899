WITH gathered AS (
    SELECT client_id, emp_id, peer_group_type, peer_group_size,
           map(list(metric), list(peer_percentile)) AS p,
           map(list(metric), list(peer_percentile::VARCHAR::DECIMAL(38, 1))) AS p_shown,
           map(list(metric), list(metric_value::VARCHAR::DECIMAL(38, 1))) AS v_shown
    FROM fraud_peer_zscores
    GROUP BY ALL
), scored AS (
    SELECT *, ['door_mismatch', 'pingpong', 'odd_hours', 'session_length', 'sessions_per_day'] AS five,
           len([m FOR m IN five[:3] IF p[m] >= s['multi_factor_threshold_percentile']]) AS striking,
           least(100, round(list_reduce([p[m] * s['w_' || m] / 100 FOR m IN five], lambda a, b: a + b)
                            + coalesce(s['multi_factor_bonus_' || striking], 0)))::INT AS risk_score
    FROM gathered JOIN model_setting_maps USING (client_id)
    WHERE model = 'fraud'
)
SELECT client_id, emp_id, department, emp_role, coalesce(site_name, '') AS site_name, risk_score,
       CASE WHEN risk_score >= s['threshold_high'] THEN 'Critical Risk'
            WHEN risk_score >= s['threshold_medium'] THEN 'High Risk'
            WHEN risk_score >= s['threshold_low'] THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_type,
       concat('Door mismatch: ', p_shown['door_mismatch'], '%ile (', v_shown['door_mismatch'], '%); ',
              'Ping-pong: ', p_shown['pingpong'], '%ile (', v_shown['pingpong'], '%); ',
              'Odd hours: ', p_shown['odd_hours'], '%ile (', v_shown['odd_hours'], '%); ',
              'Session length: ', p_shown['session_length'], '%ile; ',
              'Sessions/day: ', p_shown['sessions_per_day'], '%ile; ',
              'Peer group: ', peer_group_type, ' (n=', peer_group_size, ')') AS score_explanation
FROM scored JOIN employee_attributes USING (client_id, emp_id)
