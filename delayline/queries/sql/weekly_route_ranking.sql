WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY round(avg_delay_seconds, 6) DESC)
               AS delay_rank
    FROM (
        SELECT date_trunc('week', event_date)::DATE AS week_start, route_id,
               avg(day_delay) AS avg_delay_seconds
        FROM {{day_values}}
        GROUP BY ALL
    )
)
SELECT ranked.*, earlier.avg_delay_seconds AS previous_delay, earlier.delay_rank AS previous_rank
FROM ranked
LEFT JOIN ranked earlier
    ON ranked.route_id = earlier.route_id AND ranked.week_start = earlier.week_start + 7
