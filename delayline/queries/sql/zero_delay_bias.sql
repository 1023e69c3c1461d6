WITH delays AS (
    SELECT route_id, coalesce(stop.arrival.delay, stop.departure.delay) AS reported,
           coalesce(nullif(stop.arrival.delay, 0), nullif(stop.departure.delay, 0)) AS nonzero
    FROM (SELECT route_id, unnest(updates) AS stop FROM {{polled_trips}})
    WHERE route_id IS NOT NULL
)
SELECT route_id, count(*) AS update_count, count(nonzero) AS nonzero_count,
       count(reported) AS reported_count, avg(nonzero) AS avg_nonzero_delay,
       avg(reported) AS avg_reported_delay
FROM delays
GROUP BY ALL
