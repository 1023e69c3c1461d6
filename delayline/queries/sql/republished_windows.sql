SELECT route_id, window_start, count(DISTINCT msg_id) AS message_count,
       min(avg_delay_seconds) AS min_delay, max(avg_delay_seconds) AS max_delay,
       count(DISTINCT avg_delay_seconds) > 1 AS is_conflict
FROM {{decoded_windows}}
WHERE route_id IS NOT NULL
GROUP BY ALL HAVING message_count >= 2
