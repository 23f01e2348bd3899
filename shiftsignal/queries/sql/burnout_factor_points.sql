WITH signs AS (
    SELECT client_id, emp_id, s, hours_change AS h, -arrival_change AS a, departure_change AS d,
           non_workday_change AS n, presence_pct_r AS p,
           if(absence_pct_b > 0, -absence_change, NULL) AS fewer_absences,
           p >= s['presence_threshold_moderate'] AND p >= presence_pct_b AS sustained
    FROM behaviour_changes c
    JOIN period_metrics USING (client_id, emp_id)
    JOIN model_setting_maps USING (client_id)
    WHERE model = 'burnout'
      AND c.workdays_b >= s['min_baseline_days'] AND c.workdays_r >= s['min_recent_days']
), tiers AS (
    SELECT *, ['critical', 'high', 'moderate'] AS three,
           [t FOR t IN three IF h > s['hours_threshold_' || t]][1] AS h_tier,
           [t FOR t IN three IF a >= s['arrival_threshold_' || t]][1] AS a_tier,
           [t FOR t IN three IF d > s['departure_threshold_' || t]][1] AS d_tier,
           [t FOR t IN three IF n >= s['non_workday_threshold_' || t]][1] AS n_tier
    FROM signs
)
SELECT client_id, emp_id,
       least(greatest(h, 0), 1) * s['w_hours_increase'] * coalesce(s['hours_mult_' || h_tier], 1)
           AS hours_pts,
       if(a >= s['arrival_threshold_moderate'], least(greatest(a / 60, 0), 1), 0)
           * s['w_arrival_earlier'] * coalesce(s['arrival_mult_' || a_tier], 1) AS arrival_pts,
       if(d > s['departure_threshold_moderate'], least(greatest(d / 60, 0), 1), 0)
           * s['w_departure_later'] * coalesce(s['departure_mult_' || d_tier], 1) AS departure_pts,
       least(greatest(n / 5, 0), 1) * s['w_non_workday_increase']
           * coalesce(s['non_workday_mult_' || n_tier], 1) AS non_workday_pts,
       s['w_sustained_presence']
           * CASE WHEN NOT sustained THEN 0 WHEN p >= s['presence_threshold_critical'] THEN 1
                  WHEN p >= s['presence_threshold_high'] THEN 0.7 ELSE 0.4 END AS sustained_pts,
       s['w_working_while_sick']
           * CASE WHEN fewer_absences > s['working_sick_absence_threshold_high']
                       AND h > s['working_sick_hours_threshold_high'] THEN 1
                  WHEN fewer_absences > s['working_sick_absence_threshold_moderate']
                       AND h > s['working_sick_hours_threshold_moderate'] THEN 0.6
                  ELSE 0 END AS sick_pts,
       sustained::INT + (h > s['multi_factor_threshold_hours_pct'])::INT
           + (a >= s['multi_factor_threshold_arrival_min'])::INT
           + (d > s['multi_factor_threshold_departure_min'])::INT
           + (n > s['multi_factor_threshold_non_workday'])::INT AS factor_count,
       coalesce(s['multi_factor_bonus_' || least(factor_count, 4)], 0) AS bonus_pts
FROM tiers
