WITH fronts AS (
    SELECT *, max(poll_epoch) OVER (
        ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM {{timed_events}}
)
SELECT event_date, wait_seconds, count(*) AS event_count,
       count(*) FILTER (poll_epoch < front) AS out_of_order_count,
       count(*) FILTER ((poll_epoch // 60 + 1) * 60 <= front - wait_seconds) AS dropped_count
FROM (SELECT *, unnest([30, 120, 600]) AS wait_seconds FROM fronts)
WHERE route_id IS NOT NULL AND delay_seconds IS NOT NULL
GROUP BY ALL
