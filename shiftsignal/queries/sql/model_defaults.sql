-- The settings of the three risk models: names that share a stem, their endings and defaults.
WITH tiers AS (SELECT ['critical', 'high', 'moderate'] AS three, ['low', 'medium', 'high'] AS levels)
SELECT model, stem || unnest(endings) AS setting, is_integer, unnest(defaults)::DOUBLE AS default_value,
       generate_subscripts(endings, 1) AS place
FROM tiers, LATERAL (VALUES
    ('flight', 'w_', ['attendance_decline', 'absence_increase', 'hours_decline', 'arrival_change',
                      'departure_change', 'non_workday_change'], false, [35, 20, 15, 10, 10, 5]),
    ('flight', 'attendance_threshold_', three, false, [0.3, 0.2, 0.1]),
    ('flight', 'attendance_mult_', three, false, [1.5, 1.3, 1.1]),
    ('flight', 'absence_threshold_', three[:2], false, [0.25, 0.15]),
    ('flight', 'absence_mult_', three[:2], false, [1.4, 1.2]),
    ('flight', 'multi_factor_threshold_', ['pct'], false, [0.05]),
    ('flight', 'multi_factor_threshold_', ['arrival_min', 'departure_min'], true, [15, 15]),
    ('flight', 'multi_factor_bonus_', ['4', '3', '2'], false, [5, 3, 1]),
    ('flight', 'threshold_', levels, true, [25, 50, 75]),
    ('flight', 'min_', ['baseline_days', 'recent_days'], true, [14, 7]),
    ('burnout', 'w_', ['hours_increase', 'arrival_earlier', 'departure_later', 'non_workday_increase',
                       'sustained_presence', 'working_while_sick'], false, [40, 15, 15, 15, 10, 5]),
    ('burnout', 'hours_threshold_', three, false, [0.3, 0.2, 0.1]),
    ('burnout', 'arrival_threshold_', three, true, [90, 60, 30]),
    ('burnout', 'departure_threshold_', three, true, [90, 60, 30]),
    ('burnout', 'non_workday_threshold_', three, true, [6, 4, 2]),
    ('burnout', 'hours_mult_', three, false, [1.5, 1.3, 1.1]),
    ('burnout', 'arrival_mult_', three, false, [1.5, 1.3, 1.1]),
    ('burnout', 'departure_mult_', three, false, [1.5, 1.3, 1.1]),
    ('burnout', 'non_workday_mult_', three, false, [1.5, 1.3, 1.1]),
    ('burnout', 'presence_threshold_', three, false, [0.98, 0.95, 0.9]),
    ('burnout', 'working_sick_absence_threshold_', three[2:], false, [0.2, 0.1]),
    ('burnout', 'working_sick_hours_threshold_', three[2:], false, [0.1, 0.05]),
    ('burnout', 'multi_factor_threshold_', ['hours_pct'], false, [0.1]),
    ('burnout', 'multi_factor_threshold_', ['arrival_min', 'departure_min', 'non_workday'], true,
        [30, 30, 1]),
    ('burnout', 'multi_factor_bonus_', ['4', '3', '2'], false, [10, 6, 3]),
    ('burnout', 'threshold_', levels, true, [30, 50, 70]),
    ('burnout', 'min_', ['baseline_days', 'recent_days'], true, [14, 7]),
    ('fraud', 'w_', ['door_mismatch', 'pingpong', 'odd_hours', 'session_length', 'sessions_per_day'],
        false, [35, 25, 15, 10, 10]),
    ('fraud', 'multi_factor_', ['threshold_percentile', 'bonus_3', 'bonus_2'], false, [90, 5, 3]),
    ('fraud', 'session_length_', ['negative_threshold'], false, [-2]),
    ('fraud', 'threshold_', levels, true, [40, 60, 80]),
    ('fraud', 'min_', ['peer_group_size', 'days_analyzed'], true, [5, 5])
) families (model, stem, endings, is_integer, defaults)
