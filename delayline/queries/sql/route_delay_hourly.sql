SELECT event_date, hour(window_start)::INT AS hour_of_day, route_id,
       avg(w.avg_delay_seconds) AS avg_delay_seconds, count(w.avg_delay_seconds) AS window_count
FROM {{decoded_windows}} w
GROUP BY ALL
