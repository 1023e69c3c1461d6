SELECT trip_id, min(poll_epoch) AS start_epoch, max(poll_epoch) AS end_epoch, count(*) AS fix_count,
       arg_min(latitude, poll_epoch) AS latitude, arg_min(longitude, poll_epoch) AS longitude
FROM (
    SELECT *, count(*) FILTER (metres > 30 OR seconds > 90) OVER (
        PARTITION BY trip_id ORDER BY poll_epoch) AS moves
    FROM {{fix_steps}}
)
GROUP BY trip_id, moves HAVING end_epoch - start_epoch >= 120
