WITH bad_minutes AS (
    SELECT route_id, minute_start, avg(delay_seconds) AS delay
    FROM {{route_delays}}
    WHERE minute_start + INTERVAL 1 MINUTE <= {{final_watermark}}
    GROUP BY ALL HAVING delay > 300
)
SELECT route_id, minute_start AS episode_start, minute_start + INTERVAL 3 MINUTE AS raised_at,
       greatest(delay, lead(delay) OVER route, lead(delay, 2) OVER route) AS peak_delay_seconds
FROM bad_minutes
WINDOW route AS (PARTITION BY route_id ORDER BY minute_start)
QUALIFY lead(minute_start, 2) OVER route = minute_start + INTERVAL 2 MINUTE
    AND lag(minute_start) OVER route IS DISTINCT FROM minute_start - INTERVAL 1 MINUTE
