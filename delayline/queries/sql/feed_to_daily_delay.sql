WITH delays AS (
    SELECT route_id, date_trunc('minute', make_timestamp(poll_epoch * 1000000)) AS minute_start,
           coalesce(nullif(stop.arrival.delay, 0), nullif(stop.departure.delay, 0)) AS delay
    FROM (SELECT *, unnest(updates) AS stop FROM {{polled_trips}})
), minute_means AS (
    SELECT route_id, minute_start, avg(delay) AS delay
    FROM delays WHERE route_id IS NOT NULL AND delay IS NOT NULL
    GROUP BY route_id, minute_start
)
SELECT minute_start::DATE AS event_date, route_id, route_short_name, route_long_name,
       avg(delay) AS avg_delay_seconds
FROM minute_means LEFT JOIN routes USING (route_id)
GROUP BY ALL
