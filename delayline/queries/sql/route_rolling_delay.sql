SELECT *, avg(day_delay) OVER past_week AS avg_delay_7d, count(*) OVER past_week AS days_7d,
       avg(day_delay) OVER past_month AS avg_delay_30d, count(*) OVER past_month AS days_30d
FROM {{day_values}}
WINDOW past_week AS (PARTITION BY route_id ORDER BY event_date RANGE INTERVAL 7 DAY PRECEDING),
       past_month AS (PARTITION BY route_id ORDER BY event_date RANGE INTERVAL 30 DAY PRECEDING)
