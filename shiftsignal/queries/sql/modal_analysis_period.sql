SELECT client_id, recent_start, recent_end, count(*) AS employees,
       sum(count(*)) OVER client::BIGINT AS eligible_employees,
       count(*) OVER client AS distinct_periods
FROM employee_periods
GROUP BY client_id, recent_start, recent_end
WINDOW client AS (PARTITION BY client_id)
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, recent_start) = 1
