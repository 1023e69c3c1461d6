WITH current_windows AS (
    SELECT * FROM {{decoded_windows}} WHERE route_id IS NOT NULL AND avg_delay_seconds IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY route_id, window_start ORDER BY received_at DESC, msg_id DESC) = 1
)
SELECT event_date, route_id, route_short_name, route_long_name,
       avg(avg_delay_seconds) AS avg_delay_seconds, count(*) AS window_count
FROM current_windows LEFT JOIN {{first_routes}} USING (route_id)
GROUP BY ALL
