SELECT event_date, count(*) FILTER (avg_delay_seconds <= 60) / count(*) AS on_time_rate
FROM route_delay_history
GROUP BY ALL
ORDER BY event_date
