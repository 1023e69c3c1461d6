WITH route_hours AS (
    SELECT route_id, event_date, hour(window_start)::INT AS hour_of_day,
           avg(avg_delay_seconds) AS delay
    FROM {{decoded_windows}}
    WHERE avg_delay_seconds IS NOT NULL AND DATE '2024-03-13' - event_date <= 7
    GROUP BY ALL
)
SELECT route_id, hour_of_day, avg(delay) AS avg_delay, count(*) AS day_count
FROM route_hours
GROUP BY ALL
ORDER BY route_id NULLS FIRST, hour_of_day
