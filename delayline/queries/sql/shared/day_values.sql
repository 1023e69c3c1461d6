-- One value per route and date.
SELECT route_id, event_date, avg(avg_delay_seconds) AS day_delay
FROM route_delay_history WHERE route_id IS NOT NULL AND avg_delay_seconds IS NOT NULL
GROUP BY ALL
