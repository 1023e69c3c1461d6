WITH placed AS (
    SELECT route_id, delay_seconds,
           make_timestamp((poll_epoch // 300 - unnest([0, 1, 2])) * 300 * 1000000) AS window_start
    FROM {{route_delays}}
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, route_id,
       count(*) AS event_count, avg(delay_seconds) AS avg_delay_seconds,
       max(delay_seconds) AS max_delay_seconds, avg((delay_seconds <= 60)::INT) AS on_time_rate
FROM placed
WHERE window_end <= {{final_watermark}}
GROUP BY ALL
