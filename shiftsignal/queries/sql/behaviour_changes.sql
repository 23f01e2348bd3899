SELECT client_id, emp_id, workdays_b, workdays_r,
       if(presence_pct_b = 0, 0, (presence_pct_r - presence_pct_b) / presence_pct_b) AS presence_change,
       if(absence_pct_b = 0, sign(absence_pct_r), (absence_pct_r - absence_pct_b) / absence_pct_b)
           AS absence_change,
       if(avg_minutes_b = 0, 0, (avg_minutes_r - avg_minutes_b) / avg_minutes_b) AS hours_change,
       avg_arrival_r // 60 - avg_arrival_b // 60 AS arrival_change,
       avg_departure_r // 60 - avg_departure_b // 60 AS departure_change,
       non_workday_presence_r - non_workday_presence_b AS non_workday_change
FROM period_metrics
