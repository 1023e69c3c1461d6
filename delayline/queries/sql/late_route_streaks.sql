SELECT route_id, min(event_date) AS start_date, max(event_date) AS end_date, count(*) AS day_count,
       avg(day_delay) AS avg_delay_seconds
FROM (
    SELECT *,
           event_date - row_number() OVER (PARTITION BY route_id ORDER BY event_date)::INT AS streak
    FROM {{day_values}} WHERE day_delay > 60
)
GROUP BY route_id, streak HAVING day_count >= 3
