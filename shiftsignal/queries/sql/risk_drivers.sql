WITH listed AS (
    SELECT client_id, emp_id, 'flight' AS model, unnest(range(6)) AS place,
           unnest(['attendance', 'absence', 'hours', 'arrival', 'departure', 'non_workday']) AS factor,
           unnest([attendance_pts, absence_pts, hours_pts, arrival_pts, departure_pts,
                   non_workday_pts]) AS addend
    FROM flight_factor_points
    UNION ALL
    SELECT client_id, emp_id, 'burnout', unnest(range(6)),
           unnest(['hours', 'arrival', 'departure', 'non_workday', 'sustained', 'sick']),
           unnest([hours_pts, arrival_pts, departure_pts, non_workday_pts, sustained_pts, sick_pts])
    FROM burnout_factor_points
    UNION ALL
    SELECT client_id, emp_id, model,
           list_position(['door_mismatch', 'pingpong', 'odd_hours', 'session_length',
                          'sessions_per_day'], metric),
           metric, peer_percentile * s['w_' || metric] / 100
    FROM fraud_peer_zscores JOIN model_setting_maps USING (client_id)
    WHERE model = 'fraud'
)
SELECT client_id, emp_id, model, factor, round(addend, 9) AS points,
       points / sum(points) OVER (PARTITION BY client_id, emp_id, model) AS points_share,
       row_number() OVER (PARTITION BY client_id, emp_id, model ORDER BY points DESC, place)::INT
           AS driver_rank
FROM listed
WHERE points > 0
