SELECT route_id, avg(avg_delay_seconds) AS avg_delay_30d
FROM route_delay_history
WHERE DATE '2024-03-05' - event_date <= 30
GROUP BY ALL
ORDER BY avg_delay_30d DESC NULLS LAST, route_id NULLS FIRST
LIMIT 5
