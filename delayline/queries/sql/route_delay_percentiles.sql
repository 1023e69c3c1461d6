SELECT event_date, route_id, len(delays) AS event_count, delays[1] AS min_delay,
       delays[ceil(50 * len(delays) / 100)::INT] AS p50_delay,
       delays[ceil(90 * len(delays) / 100)::INT] AS p90_delay,
       delays[ceil(99 * len(delays) / 100)::INT] AS p99_delay,
       delays[-1] AS max_delay
FROM (
    SELECT event_date, route_id, list(delay_seconds ORDER BY delay_seconds) AS delays
    FROM {{route_delays}}
    GROUP BY ALL
)
