WITH weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY route_id, minute_start) AS weight
    FROM {{route_delays}}
)
SELECT event_date, route_id, count(*) AS event_count, count(DISTINCT minute_start) AS window_count,
       avg(delay_seconds) AS event_mean, sum(delay_seconds * weight) / sum(weight) AS window_mean
FROM weighted
GROUP BY ALL
