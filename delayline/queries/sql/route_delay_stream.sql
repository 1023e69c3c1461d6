WITH messages AS {{decoded_events}}
SELECT make_timestamp(poll_epoch // 60 * 60 * 1000000) AS window_start,
       make_timestamp((poll_epoch // 60 + 1) * 60 * 1000000) AS window_end,
       route_id, avg(delay_seconds) AS avg_delay_seconds
FROM messages
WHERE route_id IS NOT NULL AND delay_seconds IS NOT NULL
  AND (poll_epoch // 60 + 1) * 60 <= (SELECT max(poll_epoch) - 30 FROM messages)
GROUP BY ALL
