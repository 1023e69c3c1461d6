SELECT event_date, route_id, NULL::VARCHAR AS route_short_name, NULL::VARCHAR AS route_long_name,
       avg(avg_delay_seconds) AS avg_delay_seconds
FROM {{decoded_windows}}
WHERE event_date = DATE '2024-03-13'
GROUP BY event_date, route_id
