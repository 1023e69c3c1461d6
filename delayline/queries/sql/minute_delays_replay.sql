SELECT minute_start AS window_start, minute_start + INTERVAL 1 MINUTE AS window_end, route_id,
       avg(delay_seconds) AS avg_delay_seconds, count(*) AS event_count
FROM {{route_delays}}
GROUP BY ALL
