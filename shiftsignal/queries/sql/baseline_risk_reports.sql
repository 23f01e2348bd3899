WITH addends AS (
    SELECT client_id, emp_id, 'flight' AS model,
           ['Attendance', 'Absence', 'Hours', 'Arrival', 'Departure', 'Non-workday',
            'Multi-factor bonus'] AS labels,
           [attendance_pts, absence_pts, hours_pts, arrival_pts, departure_pts, non_workday_pts,
            bonus_pts] AS points
    FROM flight_factor_points
    UNION ALL
    SELECT client_id, emp_id, 'burnout',
           ['Hours', 'Arrival', 'Departure', 'Non-workday', 'Sustained presence',
            'Working while sick', 'Multi-factor bonus'],
           [hours_pts, arrival_pts, departure_pts, non_workday_pts, sustained_pts, sick_pts, bonus_pts]
    FROM burnout_factor_points
), totalled AS (
    SELECT *, list_reduce(points, lambda a, b: a + b) AS total FROM addends
)
SELECT model, client_id, emp_id, department, emp_role, coalesce(site_name, '') AS site_name,
       least(trunc(total), 100)::INT AS risk_score,
       CASE WHEN total >= s['threshold_high'] THEN 'Critical Risk'
            WHEN total >= s['threshold_medium'] THEN 'High Risk'
            WHEN total >= s['threshold_low'] THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_type,
       array_to_string([concat(labels[i], ': ', points[i]::VARCHAR::DECIMAL(38, 1), 'pts')
                        FOR i IN range(1, 8)], '; ') AS score_explanation
FROM totalled
JOIN employee_attributes USING (client_id, emp_id)
JOIN model_setting_maps USING (client_id, model)
