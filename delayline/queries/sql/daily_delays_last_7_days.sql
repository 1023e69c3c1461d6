SELECT event_date, route_id, avg_delay_seconds
FROM route_delay_history
WHERE DATE '2024-03-05' - event_date <= 7
ORDER BY event_date DESC, avg_delay_seconds DESC NULLS LAST, route_id NULLS FIRST
