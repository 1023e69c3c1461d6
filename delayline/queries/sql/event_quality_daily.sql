WITH graded AS (
    SELECT *, CASE WHEN is_broken THEN 'broken'
                   WHEN poll_epoch IS NULL THEN 'bad_timestamp'
                   WHEN route_id IS NULL THEN 'no_route'
                   WHEN delay_seconds IS NULL THEN 'no_delay'
                   ELSE 'usable' END AS grade
    FROM {{decoded_events}}
)
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS message_count,
       count(*) FILTER (grade = 'broken') AS broken_count,
       count(*) FILTER (grade = 'bad_timestamp') AS bad_timestamp_count,
       count(*) FILTER (grade = 'no_route') AS no_route_count,
       count(*) FILTER (grade = 'no_delay') AS no_delay_count,
       count(*) FILTER (grade = 'usable') AS usable_count,
       count(*) FILTER (grade = 'usable' AND epoch_us(received_at) > (poll_epoch + 30) * 1000000)
           AS slow_count,
       count(*) - count(DISTINCT msg_id) AS repeat_count
FROM graded
GROUP BY ALL
