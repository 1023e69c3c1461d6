SELECT timezone('America/New_York', timezone('UTC', window_start))::DATE AS local_date, route_id,
       avg(w.avg_delay_seconds) AS avg_delay_seconds, count(w.avg_delay_seconds) AS window_count
FROM {{decoded_windows}} w
GROUP BY ALL
