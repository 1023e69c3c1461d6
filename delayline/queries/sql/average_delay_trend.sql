SELECT event_date, avg(avg_delay_seconds) AS avg_delay_seconds
FROM route_delay_history
GROUP BY ALL
ORDER BY event_date
