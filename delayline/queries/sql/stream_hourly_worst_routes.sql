WITH route_hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, route_id,
           avg(delay_seconds::DOUBLE) AS avg_delay_seconds
    FROM {{route_delays}}
    GROUP BY ALL
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY avg_delay_seconds DESC, route_id)::INT
           AS delay_rank,
       route_id, route_short_name, avg_delay_seconds
FROM route_hours LEFT JOIN {{first_routes}} USING (route_id)
WHERE hour_start + INTERVAL 1 HOUR <= {{final_watermark}}
QUALIFY delay_rank <= 5
